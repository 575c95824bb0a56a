-- uses: leads
WITH g AS (
    SELECT acquisition_channel, count(*) AS total_leads, count(*) FILTER (WHERE is_closed) AS closed_deals,
           sum(days_to_close) AS days_sum, count(days_to_close) AS days_n,
           CAST(sum(CASE WHEN is_closed THEN declared_monthly_revenue_brl END) * 100 AS HUGEINT) AS rev_cents,
           count(CASE WHEN is_closed THEN declared_monthly_revenue_brl END) AS rev_n
    FROM fact_leads GROUP BY acquisition_channel
)
SELECT g.acquisition_channel, c.channel_id, c.channel_label, c.channel_type, total_leads, closed_deals,
       total_leads - closed_deals AS open_leads,
       CAST(CAST((2 * CAST(closed_deals AS HUGEINT) * 10000 + total_leads) // (2 * total_leads) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(38, 2)) AS conversion_rate_pct,
       CASE WHEN days_n = 0 THEN CAST(0 AS DECIMAL(38, 1)) ELSE CAST(CAST(
           sign(days_sum) * ((2 * abs(CAST(days_sum AS HUGEINT)) * 10 + days_n) // (2 * days_n)) AS DECIMAL(38, 0)) * 0.1
           AS DECIMAL(38, 1)) END AS avg_days_to_close,
       CASE WHEN rev_n = 0 THEN CAST(0 AS DECIMAL(38, 2)) ELSE CAST(CAST(
           (2 * rev_cents + rev_n) // (2 * rev_n) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) END AS avg_deal_revenue_brl,
       CAST(COALESCE(rev_cents, 0) * 0.01 AS DECIMAL(38, 2)) AS total_pipeline_brl
FROM g LEFT JOIN channels c ON c.channel_key = g.acquisition_channel
ORDER BY total_leads DESC, acquisition_channel ASC NULLS LAST
