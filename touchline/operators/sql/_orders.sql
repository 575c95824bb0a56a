staged_orders AS (
    SELECT order_id, customer_id, lower(trim(order_status, ' ')) AS order_status,
           TRY_CAST(order_purchase_timestamp AS TIMESTAMP) AS purchased_at,
           CAST(TRY_CAST(order_purchase_timestamp AS TIMESTAMP) AS DATE) AS purchase_date,
           TRY_CAST(order_approved_at AS TIMESTAMP) AS approved_at,
           TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) AS shipped_at,
           TRY_CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_at,
           CAST(TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) AS DATE) AS estimated_delivery_date
    FROM shop_orders WHERE order_id IS NOT NULL
),
staged_payments AS (
    SELECT order_id, payment_sequential AS payment_seq, lower(trim(payment_type, ' ')) AS payment_type,
           payment_installments AS installments,
           COALESCE(CAST(payment_value AS DECIMAL(18, 2)), CAST(0 AS DECIMAL(18, 2))) AS payment_value_brl
    FROM order_payments WHERE order_id IS NOT NULL
),
staged_items AS (
    SELECT order_id, order_item_id AS item_seq, product_id, seller_id,
           TRY_CAST(shipping_limit_date AS TIMESTAMP) AS shipping_limit_at,
           COALESCE(CAST(price AS DECIMAL(18, 2)), CAST(0 AS DECIMAL(18, 2))) AS item_price_brl,
           COALESCE(CAST(freight_value AS DECIMAL(18, 2)), CAST(0 AS DECIMAL(18, 2))) AS freight_brl,
           COALESCE(CAST(price AS DECIMAL(18, 2)), CAST(0 AS DECIMAL(18, 2)))
             + COALESCE(CAST(freight_value AS DECIMAL(18, 2)), CAST(0 AS DECIMAL(18, 2))) AS item_total_brl
    FROM order_items WHERE order_id IS NOT NULL
),
fact_orders AS (
    SELECT o.order_id, o.customer_id, o.purchase_date AS date_id, o.order_status, o.purchased_at, o.approved_at,
           o.shipped_at, o.delivered_at, o.estimated_delivery_date,
           CAST(COALESCE(p.revenue, 0) AS DECIMAL(28, 2)) AS total_revenue_brl,
           CAST(COALESCE(i.item_count, 0) AS BIGINT) AS item_count,
           CAST(COALESCE(i.items_value, 0) AS DECIMAL(28, 2)) AS items_value_brl,
           CAST(COALESCE(i.freight, 0) AS DECIMAL(28, 2)) AS freight_total_brl,
           COALESCE(o.order_status = 'delivered', false) AS is_delivered
    FROM staged_orders o
    LEFT JOIN (SELECT order_id, sum(payment_value_brl) AS revenue FROM staged_payments GROUP BY order_id) p
        ON p.order_id = o.order_id
    LEFT JOIN (SELECT order_id, count(*) AS item_count, sum(item_price_brl) AS items_value, sum(freight_brl) AS freight
               FROM staged_items GROUP BY order_id) i
        ON i.order_id = o.order_id
)
