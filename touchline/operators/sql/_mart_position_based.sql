position_based_terms AS (
    SELECT campaign_id, CAST(CASE WHEN total_clicks_in_journey IN (1, 2) THEN 1 WHEN click_position = 1 OR click_position = total_clicks_in_journey THEN 2 ELSE 1 END AS HUGEINT) AS num, CAST(CASE WHEN total_clicks_in_journey = 1 THEN 1 WHEN total_clicks_in_journey = 2 THEN 2 WHEN click_position = 1 OR click_position = total_clicks_in_journey THEN 5 ELSE 5 * (total_clicks_in_journey - 2) END AS HUGEINT) AS den,
           count(*) AS clicks, sum(click_cost) AS spend
    FROM touchpoints
    WHERE is_conversion_journey = 1 AND total_clicks_in_journey > 0
    GROUP BY ALL
),
position_based_common AS (
    SELECT campaign_id, list_reduce(list(den), lambda a, b: lcm(a, b)) AS l, sum(spend) AS spend
    FROM position_based_terms GROUP BY campaign_id
),
position_based_credit AS (
    SELECT t.campaign_id, c.l, c.spend, CAST(sum(t.clicks * t.num * (c.l // t.den)) AS HUGEINT) AS units
    FROM position_based_terms t JOIN position_based_common c ON c.campaign_id IS NOT DISTINCT FROM t.campaign_id
    GROUP BY t.campaign_id, c.l, c.spend
),
mart_position_based AS (
    SELECT campaign_id, 'position_based' AS attribution_model,
           CAST(CAST((200 * units + l) // (2 * l) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) AS attributed_conversions,
           CAST(spend AS DECIMAL(38, 12)) AS total_spend,
           CASE WHEN units = 0 THEN NULL ELSE CAST(CAST(
               (2 * CAST(spend * 1000000000000 AS HUGEINT) * l * 100 + units * 1000000000000)
               // (2 * units * 1000000000000) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) END AS cpa
    FROM position_based_credit
)
