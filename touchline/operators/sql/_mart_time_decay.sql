time_decay_weights AS (
    SELECT user_id, conversion_id, campaign_id, click_cost,
           pow(0.5, (total_clicks_in_journey - click_position) / 7.0) AS w
    FROM touchpoints
    WHERE is_conversion_journey = 1 AND total_clicks_in_journey > 0
),
time_decay_credits AS (
    SELECT campaign_id, click_cost, w / NULLIF(sum(w) OVER (PARTITION BY user_id), 0) AS credit
    FROM time_decay_weights
),
mart_time_decay AS (
    SELECT campaign_id, 'time_decay' AS attribution_model,
           CAST(round(sum(credit), 2) AS DECIMAL(38, 2)) AS attributed_conversions,
           CAST(sum(click_cost) AS DECIMAL(38, 12)) AS total_spend,
           CASE WHEN sum(credit) = 0 THEN NULL
                ELSE CAST(round(CAST(sum(click_cost) AS DOUBLE) / sum(credit), 2) AS DECIMAL(38, 2)) END AS cpa
    FROM time_decay_credits GROUP BY campaign_id
)
