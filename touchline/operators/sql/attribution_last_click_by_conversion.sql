-- uses: events, touchpoints, mart_last_click_by_conversion
SELECT * FROM mart_last_click_by_conversion
