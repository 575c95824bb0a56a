WITH cells AS (
    SELECT 'click' AS column_name, click AS value FROM ad_events
    UNION ALL SELECT 'conversion', conversion FROM ad_events
),
counts AS (
    SELECT column_name, CAST(value AS INTEGER) AS value, count(*) AS row_count
    FROM cells WHERE value IS NOT NULL GROUP BY ALL
)
SELECT column_name, value, row_count,
       CAST(CAST((2 * CAST(row_count AS HUGEINT) * 1000 + t) // (2 * t) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(38, 1)) AS pct
FROM (SELECT *, sum(row_count) OVER (PARTITION BY column_name) AS t FROM counts)
