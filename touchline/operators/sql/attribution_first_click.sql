-- uses: events, touchpoints, mart_first_click
SELECT * FROM mart_first_click
