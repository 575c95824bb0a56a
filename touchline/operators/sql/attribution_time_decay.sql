-- uses: events, touchpoints, mart_time_decay
SELECT * FROM mart_time_decay
