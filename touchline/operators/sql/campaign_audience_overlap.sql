-- uses: events, touchpoints
WITH reached AS (SELECT DISTINCT campaign_id, user_id FROM touchpoints WHERE campaign_id IS NOT NULL),
audience AS (SELECT campaign_id, count(*) AS users FROM reached GROUP BY campaign_id),
shared AS (
    SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS users
    FROM reached a JOIN reached b ON a.user_id = b.user_id AND a.campaign_id < b.campaign_id GROUP BY ALL
)
SELECT campaign_a, campaign_b, a.users AS users_a, b.users AS users_b, s.users AS shared_users,
       CAST(CAST((s.users * 20000 + least(a.users, b.users)) // (2 * least(a.users, b.users)) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(38, 2)) AS overlap_pct
FROM shared s JOIN audience a ON a.campaign_id = campaign_a JOIN audience b ON b.campaign_id = campaign_b
