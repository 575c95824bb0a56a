-- uses: events
WITH numbered AS (
    SELECT *, 1 + count(*) OVER (
        PARTITION BY campaign_id, user_id ORDER BY click_timestamp_rel
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS number
    FROM staged_events
),
caps AS (SELECT DISTINCT campaign_id, number AS cap FROM numbered)
SELECT c.campaign_id, c.cap AS frequency_cap,
       count(*) FILTER (WHERE number <= cap) AS displays_kept, count(*) FILTER (WHERE number > cap) AS displays_cut,
       count(DISTINCT user_id) FILTER (WHERE number > cap) AS users_cut,
       CAST(COALESCE(sum(click_cost) FILTER (WHERE number > cap), 0) AS DECIMAL(38, 12)) AS spend_cut,
       count(*) FILTER (WHERE number > cap AND is_click = 1 AND is_conversion_journey = 1
                        AND click_position = total_clicks_in_journey) AS last_clicks_cut
FROM caps c JOIN numbered n ON n.campaign_id IS NOT DISTINCT FROM c.campaign_id
GROUP BY c.campaign_id, c.cap
