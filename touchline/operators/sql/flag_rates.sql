SELECT count(*) AS total_rows, count(*) FILTER (WHERE click = 1) AS clicks,
       CAST(CAST((2 * CAST(count(*) FILTER (WHERE click = 1) AS HUGEINT) * 10000 + count(*)) // (2 * count(*))
                 AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) AS click_rate_pct,
       count(*) FILTER (WHERE conversion = 1) AS conversions,
       CAST(CAST((2 * CAST(count(*) FILTER (WHERE conversion = 1) AS HUGEINT) * 100000 + count(*)) // (2 * count(*))
                 AS DECIMAL(38, 0)) * 0.001 AS DECIMAL(38, 3)) AS conversion_rate_pct
FROM ad_events
