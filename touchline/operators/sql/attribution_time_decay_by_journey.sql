-- uses: events, touchpoints, mart_time_decay_by_journey
SELECT * FROM mart_time_decay_by_journey
