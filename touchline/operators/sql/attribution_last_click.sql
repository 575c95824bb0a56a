-- uses: events, touchpoints, mart_last_click
SELECT * FROM mart_last_click
