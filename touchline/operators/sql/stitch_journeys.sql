-- uses: events, touchpoints
WITH clicks AS (SELECT DISTINCT user_id, click_timestamp_rel, campaign_id, click_cost FROM touchpoints),
conversions AS (
    SELECT user_id, conversion_id, max(conversion_timestamp_rel) AS won_at FROM staged_events
    WHERE conversion_id IS NOT NULL GROUP BY ALL HAVING won_at IS NOT NULL
),
assigned AS (
    SELECT k.*, c.conversion_id, c.won_at FROM clicks k JOIN conversions c ON c.user_id = k.user_id AND c.won_at >= k.click_timestamp_rel
    QUALIFY row_number() OVER (PARTITION BY k.user_id, k.click_timestamp_rel, k.campaign_id, k.click_cost
                               ORDER BY c.won_at, c.conversion_id) = 1
)
SELECT user_id, conversion_id,
       CAST(row_number() OVER (PARTITION BY user_id, conversion_id
                               ORDER BY click_timestamp_rel, campaign_id NULLS LAST, click_cost) AS INTEGER) AS click_position,
       CAST(count(*) OVER (PARTITION BY user_id, conversion_id) AS INTEGER) AS total_clicks_in_journey,
       campaign_id, click_timestamp_rel, click_cost, won_at AS conversion_timestamp_rel
FROM assigned
