WITH cells AS (
    SELECT 'order_purchase_timestamp' AS column_name, TRY_CAST(order_purchase_timestamp AS TIMESTAMP) AS t FROM shop_orders
    UNION ALL SELECT 'order_delivered_carrier_date', TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) FROM shop_orders
    UNION ALL SELECT 'order_delivered_customer_date', TRY_CAST(order_delivered_customer_date AS TIMESTAMP) FROM shop_orders
    UNION ALL SELECT 'order_estimated_delivery_date', TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) FROM shop_orders
)
SELECT column_name, CAST(min(t) AS DATE) AS earliest_day, CAST(max(t) AS DATE) AS latest_day,
       count(*) FILTER (WHERE t IS NULL) AS missing_count
FROM cells GROUP BY column_name
