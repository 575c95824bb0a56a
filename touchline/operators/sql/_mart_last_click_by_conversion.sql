last_click_by_conversion_users AS (
    SELECT campaign_id, user_id, conversion_id, sum(click_cost) AS spend
    FROM touchpoints
    WHERE is_conversion_journey = 1 AND click_position = total_clicks_in_journey
    GROUP BY campaign_id, user_id, conversion_id
),
last_click_by_conversion_campaigns AS (
    SELECT campaign_id, count(*) AS conversions, sum(spend) AS spend,
           CAST(sum(spend) * 1000000000000 AS HUGEINT) AS spend_units
    FROM last_click_by_conversion_users GROUP BY campaign_id
),
mart_last_click_by_conversion AS (
    SELECT campaign_id, 'last_click_conversions' AS attribution_model, CAST(conversions AS BIGINT) AS attributed_conversions,
           CAST(spend AS DECIMAL(38, 12)) AS total_spend,
           CAST(CAST((2 * spend_units * 100 + conversions * 1000000000000) // (2 * conversions * 1000000000000)
                     AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) AS cpa
    FROM last_click_by_conversion_campaigns
)
