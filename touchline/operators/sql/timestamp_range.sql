SELECT min("timestamp") AS min_value, max("timestamp") AS max_value, max("timestamp") - min("timestamp") AS span_seconds,
       CAST(CAST((2 * CAST(max("timestamp") - min("timestamp") AS HUGEINT) * 10 + 3600) // 7200 AS DECIMAL(38, 0)) * 0.1
            AS DECIMAL(38, 1)) AS span_hours,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS null_count
FROM ad_events
