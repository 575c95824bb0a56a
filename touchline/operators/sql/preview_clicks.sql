SELECT * FROM ad_events WHERE click = 1
ORDER BY ALL ASC NULLS LAST
LIMIT 3
