-- uses: events, touchpoints
WITH journeys AS (
    SELECT user_id, conversion_id,
           string_agg(COALESCE(campaign_id, '(none)'), ' > '
                      ORDER BY click_position ASC NULLS LAST, click_timestamp_rel, campaign_id ASC NULLS LAST) AS path,
           count(*) AS steps, sum(click_cost) AS spend
    FROM touchpoints WHERE is_conversion_journey = 1 AND conversion_id IS NOT NULL
    GROUP BY user_id, conversion_id
)
SELECT path, CAST(steps AS INTEGER) AS path_length, count(*) AS journeys, CAST(sum(spend) AS DECIMAL(38, 12)) AS total_spend
FROM journeys GROUP BY path, steps
