-- uses: events, touchpoints
SELECT campaign_id, CAST(floor(click_timestamp_rel / 86400) AS BIGINT) AS day_index, count(*) AS clicks,
       count(DISTINCT user_id) AS users, count(*) FILTER (WHERE is_conversion_journey = 1) AS converting_clicks,
       CAST(sum(click_cost) AS DECIMAL(38, 12)) AS spend
FROM touchpoints GROUP BY ALL
