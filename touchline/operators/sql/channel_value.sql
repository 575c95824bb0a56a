-- uses: leads, orders
WITH base AS (SELECT * FROM fact_leads WHERE is_closed),
g AS (
    SELECT acquisition_channel, count(*) AS total_leads, count(*) FILTER (WHERE is_closed) AS closed_deals,
           CAST(sum(CASE WHEN is_closed THEN declared_monthly_revenue_brl END) * 100 AS HUGEINT) AS rev_cents,
           count(CASE WHEN is_closed THEN declared_monthly_revenue_brl END) AS rev_n
    FROM base GROUP BY acquisition_channel
),
m AS (
    SELECT l.acquisition_channel, count(DISTINCT o.order_id) AS orders_generated,
           CAST(sum(o.total_revenue_brl) * 100 AS HUGEINT) AS gmv_cents
    FROM base l JOIN fact_orders o ON o.customer_id = l.seller_id AND o.is_delivered
    WHERE l.acquisition_channel IS NOT NULL
    GROUP BY l.acquisition_channel
)
SELECT g.acquisition_channel, c.channel_label, c.channel_type, total_leads, closed_deals,
       CAST(CAST((2 * CAST(closed_deals AS HUGEINT) * 10000 + total_leads) // (2 * total_leads) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(38, 2)) AS conversion_rate_pct,
       CASE WHEN rev_n = 0 THEN CAST(0 AS DECIMAL(38, 2)) ELSE CAST(CAST(
           (2 * rev_cents + rev_n) // (2 * rev_n) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) END
           AS avg_declared_monthly_rev_brl,
       CAST(COALESCE(rev_cents, 0) * 0.01 AS DECIMAL(38, 2)) AS total_declared_monthly_rev_brl,
       CAST(COALESCE(rev_cents, 0) * 12 * 0.01 AS DECIMAL(38, 2)) AS annual_revenue_potential_brl,
       CAST(COALESCE(m.orders_generated, 0) AS BIGINT) AS orders_generated,
       CAST(COALESCE(m.gmv_cents, 0) * 0.01 AS DECIMAL(38, 2)) AS gmv_brl
FROM g
LEFT JOIN m ON m.acquisition_channel = g.acquisition_channel
LEFT JOIN channels c ON c.channel_key = g.acquisition_channel
ORDER BY annual_revenue_potential_brl DESC, acquisition_channel ASC NULLS LAST
