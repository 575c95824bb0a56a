-- uses: events, touchpoints, leads, spend
WITH display AS (
    SELECT sum(click_cost) AS spend,
           count(DISTINCT user_id) FILTER (WHERE is_conversion_journey = 1) AS customers
    FROM touchpoints
),
won AS (
    SELECT acquisition_channel, count(DISTINCT mql_id) AS customers
    FROM fact_leads WHERE is_closed GROUP BY acquisition_channel
)
SELECT 'display_campaigns' AS acquisition_channel, 'Paid' AS channel_type, 'clickstream' AS spend_source,
       CAST(CAST((2 * CAST(spend * 1000000000000 AS HUGEINT) * 100 + 1000000000000) // 2000000000000
                 AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) AS marketing_spend,
       CAST(customers AS BIGINT) AS customers_acquired,
       CASE WHEN customers = 0 THEN NULL ELSE CAST(CAST(
           (2 * CAST(spend * 1000000000000 AS HUGEINT) * 100 + customers * 1000000000000)
           // (2 * customers * 1000000000000) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) END AS cac
FROM display
UNION ALL
SELECT COALESCE(w.acquisition_channel, s.acquisition_channel), c.channel_type,
       CASE WHEN s.spend IS NOT NULL THEN 'channel_spend' END, CAST(s.spend AS DECIMAL(38, 2)),
       CAST(COALESCE(w.customers, 0) AS BIGINT),
       CASE WHEN w.customers > 0 THEN
           CAST(sign(s.spend) * ((CAST(abs(s.spend) * 100 AS HUGEINT) * 2 + w.customers) // (2 * w.customers)) * 0.01
                AS DECIMAL(38, 2)) END
FROM won w
FULL JOIN (SELECT acquisition_channel, sum(spend) AS spend FROM staged_spend
           WHERE acquisition_channel IS NOT NULL GROUP BY acquisition_channel) s
    ON s.acquisition_channel = w.acquisition_channel
LEFT JOIN channels c ON c.channel_key = COALESCE(w.acquisition_channel, s.acquisition_channel)
