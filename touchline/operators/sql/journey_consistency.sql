-- uses: events, touchpoints
WITH j AS (
    SELECT user_id, conversion_id, count(*) AS observed_clicks, max(total_clicks_in_journey) AS declared_clicks,
           min(total_clicks_in_journey) AS min_declared,
           count(*) FILTER (WHERE total_clicks_in_journey IS NULL) AS null_declared,
           count(DISTINCT click_position) AS distinct_positions,
           count(*) FILTER (WHERE click_position IS NULL) AS null_positions
    FROM touchpoints WHERE is_conversion_journey = 1 AND conversion_id IS NOT NULL
    GROUP BY user_id, conversion_id
)
SELECT user_id, conversion_id, observed_clicks, declared_clicks, distinct_positions, null_positions
FROM j
WHERE declared_clicks IS NULL OR observed_clicks <> declared_clicks OR null_positions > 0
   OR distinct_positions <> observed_clicks OR min_declared <> declared_clicks OR null_declared > 0
