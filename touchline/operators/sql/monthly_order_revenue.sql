-- uses: orders
WITH per_order AS (
    SELECT strftime(date_id, '%Y-%m') AS year_month, order_id, bool_or(is_delivered) AS delivered,
           max(total_revenue_brl) AS revenue, max(items_value_brl) AS items_value, max(freight_total_brl) AS freight
    FROM fact_orders GROUP BY ALL
),
g AS (
    SELECT year_month, count(*) AS orders, count(*) FILTER (WHERE delivered) AS delivered_orders,
           sum(revenue) AS revenue, sum(items_value) AS items_value, sum(freight) AS freight
    FROM per_order GROUP BY year_month
)
SELECT year_month, CAST(orders AS BIGINT) AS orders, CAST(delivered_orders AS BIGINT) AS delivered_orders,
       CAST(revenue AS DECIMAL(38, 2)) AS revenue_brl, CAST(items_value AS DECIMAL(38, 2)) AS items_value_brl,
       CAST(freight AS DECIMAL(38, 2)) AS freight_brl,
       CAST(CAST((2 * CAST(revenue * 100 AS HUGEINT) + orders) // (2 * orders) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(38, 2)) AS avg_order_value_brl
FROM g
