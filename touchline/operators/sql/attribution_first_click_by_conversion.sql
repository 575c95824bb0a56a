-- uses: events, touchpoints, mart_first_click_by_conversion
SELECT * FROM mart_first_click_by_conversion
