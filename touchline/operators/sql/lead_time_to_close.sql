-- uses: leads
WITH won AS (SELECT mql_id, min(won_date) AS closed_on FROM staged_deals GROUP BY mql_id),
times AS (
    SELECT l.acquisition_channel, w.closed_on IS NOT NULL AS closed,
           greatest(CAST(COALESCE(w.closed_on, (SELECT max(won_date) FROM staged_deals)) - l.first_contact_date AS INTEGER), 0) AS days
    FROM staged_leads l LEFT JOIN won w ON w.mql_id = l.mql_id
    WHERE l.first_contact_date IS NOT NULL
),
steps AS (
    SELECT c.acquisition_channel, c.days, count(*) AS leads_at_risk, count(*) FILTER (t.closed AND t.days = c.days) AS leads_closed
    FROM (SELECT DISTINCT acquisition_channel, days FROM times WHERE closed) c
    JOIN times t ON t.acquisition_channel IS NOT DISTINCT FROM c.acquisition_channel AND t.days >= c.days
    GROUP BY c.acquisition_channel, c.days
)
SELECT acquisition_channel, days, leads_at_risk, leads_closed,
       1 - product(1 - leads_closed / leads_at_risk) OVER (PARTITION BY acquisition_channel ORDER BY days) AS share_closed
FROM steps
