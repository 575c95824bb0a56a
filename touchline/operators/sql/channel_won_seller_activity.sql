-- uses: leads, orders
WITH won AS (
    SELECT DISTINCT acquisition_channel, seller_id, won_date FROM fact_leads
    WHERE is_closed AND acquisition_channel IS NOT NULL AND seller_id IS NOT NULL
),
selling_days AS (
    SELECT DISTINCT i.seller_id, o.date_id AS sale_date
    FROM staged_items i JOIN fact_orders o ON o.order_id = i.order_id AND o.is_delivered
),
per_won AS (
    SELECT w.acquisition_channel, w.seller_id, w.won_date,
           (SELECT min(s.sale_date) FROM selling_days s
            WHERE s.seller_id = w.seller_id AND s.sale_date >= w.won_date) AS first_sale
    FROM won w
),
per_seller AS (
    SELECT acquisition_channel, seller_id, min(CAST(first_sale - won_date AS BIGINT)) AS days
    FROM per_won GROUP BY acquisition_channel, seller_id
),
g AS (
    SELECT acquisition_channel, count(*) AS won_sellers, count(days) AS selling_sellers, sum(days) AS days_sum
    FROM per_seller GROUP BY acquisition_channel
)
SELECT acquisition_channel, CAST(won_sellers AS BIGINT) AS won_sellers, CAST(selling_sellers AS BIGINT) AS selling_sellers,
       CASE WHEN selling_sellers = 0 THEN NULL ELSE CAST(CAST(
           sign(days_sum) * ((2 * abs(CAST(days_sum AS HUGEINT)) * 10 + selling_sellers) // (2 * selling_sellers))
           AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(38, 1)) END AS avg_days_to_first_sale
FROM g
