WITH counts AS (
    SELECT CAST(click_nb AS INTEGER) AS click_nb, count(*) AS row_count
    FROM ad_events WHERE click = 1 AND click_nb IS NOT NULL GROUP BY 1
)
SELECT click_nb, row_count,
       CAST(CAST((2 * CAST(row_count AS HUGEINT) * 1000 + t) // (2 * t) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(38, 1)) AS pct
FROM (SELECT *, sum(row_count) OVER () AS t FROM counts)
ORDER BY row_count DESC, click_nb ASC
LIMIT 10
