-- uses: leads, orders
WITH won AS (
    SELECT DISTINCT acquisition_channel, seller_id FROM fact_leads
    WHERE is_closed AND acquisition_channel IS NOT NULL
),
delivered AS (SELECT DISTINCT order_id FROM fact_orders WHERE is_delivered),
matches AS (
    SELECT w.acquisition_channel, i.order_id, i.item_total_brl
    FROM won w JOIN staged_items i ON i.seller_id = w.seller_id
    WHERE i.order_id IN (SELECT order_id FROM delivered)
)
SELECT w.acquisition_channel, CAST(count(DISTINCT w.seller_id) AS BIGINT) AS won_sellers,
       CAST(COALESCE(max(m.orders), 0) AS BIGINT) AS orders_generated,
       CAST(COALESCE(max(m.gmv), 0) AS DECIMAL(38, 2)) AS gmv_brl
FROM won w
LEFT JOIN (SELECT acquisition_channel, count(DISTINCT order_id) AS orders, sum(item_total_brl) AS gmv
           FROM matches GROUP BY acquisition_channel) m ON m.acquisition_channel = w.acquisition_channel
GROUP BY w.acquisition_channel
