-- uses: leads, orders
WITH won AS (
    SELECT DISTINCT acquisition_channel, seller_id FROM fact_leads
    WHERE is_closed AND acquisition_channel IS NOT NULL AND seller_id IS NOT NULL
),
sold AS (
    SELECT i.*, strftime(o.date_id, '%Y-%m') AS year_month
    FROM staged_items i JOIN (SELECT DISTINCT order_id, date_id FROM fact_orders WHERE is_delivered) o USING (order_id)
),
levels AS (
    SELECT w.acquisition_channel, s.year_month, s.seller_id, count(DISTINCT order_id) AS orders, count(*) AS items, sum(item_total_brl) AS gmv
    FROM sold s JOIN won w USING (seller_id)
    GROUP BY GROUPING SETS ((1, 2, 3), (1, 2), (1, 3), (1))
    UNION ALL
    SELECT NULL, year_month, seller_id, count(DISTINCT order_id), count(*), sum(item_total_brl)
    FROM sold WHERE seller_id IN (SELECT seller_id FROM won)
    GROUP BY GROUPING SETS ((year_month, seller_id), (year_month), (seller_id), ())
)
SELECT acquisition_channel, year_month, seller_id, orders, items, CAST(gmv AS DECIMAL(38, 2)) AS gmv_brl FROM levels WHERE items > 0
