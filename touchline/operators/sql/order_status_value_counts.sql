WITH counts AS (
    SELECT order_status AS value, count(*) AS row_count FROM shop_orders WHERE order_status IS NOT NULL  GROUP BY 1
)
SELECT value, row_count,
       CAST(CAST((2 * CAST(row_count AS HUGEINT) * 1000 + t) // (2 * t) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(38, 1)) AS pct
FROM (SELECT *, sum(row_count) OVER () AS t FROM counts)
ORDER BY row_count DESC, value ASC
