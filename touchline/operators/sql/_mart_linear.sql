linear_terms AS (
    SELECT campaign_id, CAST(1 AS HUGEINT) AS num, CAST(total_clicks_in_journey AS HUGEINT) AS den,
           count(*) AS clicks, sum(click_cost) AS spend
    FROM touchpoints
    WHERE is_conversion_journey = 1 AND total_clicks_in_journey > 0
    GROUP BY ALL
),
linear_common AS (
    SELECT campaign_id, list_reduce(list(den), lambda a, b: lcm(a, b)) AS l, sum(spend) AS spend
    FROM linear_terms GROUP BY campaign_id
),
linear_credit AS (
    SELECT t.campaign_id, c.l, c.spend, CAST(sum(t.clicks * t.num * (c.l // t.den)) AS HUGEINT) AS units
    FROM linear_terms t JOIN linear_common c ON c.campaign_id IS NOT DISTINCT FROM t.campaign_id
    GROUP BY t.campaign_id, c.l, c.spend
),
mart_linear AS (
    SELECT campaign_id, 'linear' AS attribution_model,
           CAST(CAST((200 * units + l) // (2 * l) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) AS attributed_conversions,
           CAST(spend AS DECIMAL(38, 12)) AS total_spend,
           CASE WHEN units = 0 THEN NULL ELSE CAST(CAST(
               (2 * CAST(spend * 1000000000000 AS HUGEINT) * l * 100 + units * 1000000000000)
               // (2 * units * 1000000000000) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) END AS cpa
    FROM linear_credit
)
