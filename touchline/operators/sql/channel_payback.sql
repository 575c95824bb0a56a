-- uses: leads, orders, spend
WITH won AS (
    SELECT acquisition_channel, seller_id, min(won_date) AS won_date FROM fact_leads
    WHERE is_closed AND acquisition_channel IS NOT NULL AND seller_id IS NOT NULL GROUP BY ALL
),
rows AS (
    SELECT acquisition_channel, date_trunc('month', spend_date) AS month, spend, 0 AS gmv
    FROM staged_spend WHERE acquisition_channel IS NOT NULL
    UNION ALL
    SELECT w.acquisition_channel, date_trunc('month', o.date_id), 0, i.item_total_brl
    FROM staged_items i
    JOIN (SELECT DISTINCT order_id, date_id FROM fact_orders WHERE is_delivered) o ON o.order_id = i.order_id
    JOIN won w ON w.seller_id = i.seller_id AND o.date_id >= w.won_date
),
months AS (
    SELECT c.acquisition_channel, unnest(generate_series(c.first, e.last, INTERVAL 1 MONTH)) AS month
    FROM (SELECT acquisition_channel, min(month) AS first FROM rows GROUP BY ALL) c, (SELECT max(month) AS last FROM rows) e
),
sums AS (
    SELECT m.acquisition_channel, m.month, COALESCE(sum(r.spend), 0) AS spend, COALESCE(sum(r.gmv), 0) AS gmv
    FROM months m LEFT JOIN rows r ON r.acquisition_channel = m.acquisition_channel AND r.month = m.month
    GROUP BY ALL
),
running AS (
    SELECT *, sum(spend) OVER w AS spent, sum(gmv) OVER w AS sold
    FROM sums WINDOW w AS (PARTITION BY acquisition_channel ORDER BY month)
)
SELECT acquisition_channel, strftime(month, '%Y-%m') AS year_month,
       CAST(spend AS DECIMAL(38, 2)) AS spend_brl, CAST(gmv AS DECIMAL(38, 2)) AS gmv_brl,
       CAST(spent AS DECIMAL(38, 2)) AS spend_to_date_brl, CAST(sold AS DECIMAL(38, 2)) AS gmv_to_date_brl,
       CASE WHEN spent > 0 THEN CAST(CAST(
           (CAST(sold * 100 AS HUGEINT) * 20000 + CAST(spent * 100 AS HUGEINT)) // (2 * CAST(spent * 100 AS HUGEINT))
           AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(38, 4)) END AS gmv_per_brl_spent
FROM running
