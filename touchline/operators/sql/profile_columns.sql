-- One row per column of every raw source; the column list is the sources' schema.
WITH p AS (
SELECT 'ad_events' AS table_name, 'timestamp' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "timestamp") AS distinct_count FROM ad_events
UNION ALL SELECT 'ad_events' AS table_name, 'uid' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "uid" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "uid") AS distinct_count FROM ad_events
UNION ALL SELECT 'ad_events' AS table_name, 'campaign' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "campaign" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "campaign") AS distinct_count FROM ad_events
UNION ALL SELECT 'ad_events' AS table_name, 'conversion' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "conversion" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "conversion") AS distinct_count FROM ad_events
UNION ALL SELECT 'ad_events' AS table_name, 'conversion_timestamp' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "conversion_timestamp" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "conversion_timestamp") AS distinct_count FROM ad_events
UNION ALL SELECT 'ad_events' AS table_name, 'conversion_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "conversion_id" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "conversion_id") AS distinct_count FROM ad_events
UNION ALL SELECT 'ad_events' AS table_name, 'attribution' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "attribution" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "attribution") AS distinct_count FROM ad_events
UNION ALL SELECT 'ad_events' AS table_name, 'click' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "click" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "click") AS distinct_count FROM ad_events
UNION ALL SELECT 'ad_events' AS table_name, 'click_pos' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "click_pos" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "click_pos") AS distinct_count FROM ad_events
UNION ALL SELECT 'ad_events' AS table_name, 'click_nb' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "click_nb" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "click_nb") AS distinct_count FROM ad_events
UNION ALL SELECT 'ad_events' AS table_name, 'cost' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "cost" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "cost") AS distinct_count FROM ad_events
UNION ALL SELECT 'ad_events' AS table_name, 'cpo' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "cpo" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "cpo") AS distinct_count FROM ad_events
UNION ALL SELECT 'ad_events' AS table_name, 'time_since_last_click' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "time_since_last_click" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "time_since_last_click") AS distinct_count FROM ad_events
UNION ALL SELECT 'ad_events' AS table_name, 'cat1' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "cat1" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "cat1") AS distinct_count FROM ad_events
UNION ALL SELECT 'ad_events' AS table_name, 'cat2' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "cat2" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "cat2") AS distinct_count FROM ad_events
UNION ALL SELECT 'ad_events' AS table_name, 'cat3' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "cat3" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "cat3") AS distinct_count FROM ad_events
UNION ALL SELECT 'ad_events' AS table_name, 'cat4' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "cat4" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "cat4") AS distinct_count FROM ad_events
UNION ALL SELECT 'ad_events' AS table_name, 'cat5' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "cat5" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "cat5") AS distinct_count FROM ad_events
UNION ALL SELECT 'ad_events' AS table_name, 'cat6' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "cat6" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "cat6") AS distinct_count FROM ad_events
UNION ALL SELECT 'ad_events' AS table_name, 'cat7' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "cat7" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "cat7") AS distinct_count FROM ad_events
UNION ALL SELECT 'ad_events' AS table_name, 'cat8' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "cat8" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "cat8") AS distinct_count FROM ad_events
UNION ALL SELECT 'ad_events' AS table_name, 'cat9' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "cat9" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "cat9") AS distinct_count FROM ad_events
UNION ALL SELECT 'mql_leads' AS table_name, 'mql_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "mql_id" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "mql_id") AS distinct_count FROM mql_leads
UNION ALL SELECT 'mql_leads' AS table_name, 'first_contact_date' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "first_contact_date" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "first_contact_date") AS distinct_count FROM mql_leads
UNION ALL SELECT 'mql_leads' AS table_name, 'landing_page_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "landing_page_id" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "landing_page_id") AS distinct_count FROM mql_leads
UNION ALL SELECT 'mql_leads' AS table_name, 'origin' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "origin" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "origin") AS distinct_count FROM mql_leads
UNION ALL SELECT 'closed_deals' AS table_name, 'mql_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "mql_id" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "mql_id") AS distinct_count FROM closed_deals
UNION ALL SELECT 'closed_deals' AS table_name, 'seller_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "seller_id" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "seller_id") AS distinct_count FROM closed_deals
UNION ALL SELECT 'closed_deals' AS table_name, 'won_date' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "won_date" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "won_date") AS distinct_count FROM closed_deals
UNION ALL SELECT 'closed_deals' AS table_name, 'business_segment' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "business_segment" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "business_segment") AS distinct_count FROM closed_deals
UNION ALL SELECT 'closed_deals' AS table_name, 'lead_type' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "lead_type" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "lead_type") AS distinct_count FROM closed_deals
UNION ALL SELECT 'closed_deals' AS table_name, 'lead_behaviour_profile' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "lead_behaviour_profile" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "lead_behaviour_profile") AS distinct_count FROM closed_deals
UNION ALL SELECT 'closed_deals' AS table_name, 'business_type' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "business_type" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "business_type") AS distinct_count FROM closed_deals
UNION ALL SELECT 'closed_deals' AS table_name, 'declared_product_catalog_size' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "declared_product_catalog_size" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "declared_product_catalog_size") AS distinct_count FROM closed_deals
UNION ALL SELECT 'closed_deals' AS table_name, 'declared_monthly_revenue' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "declared_monthly_revenue" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "declared_monthly_revenue") AS distinct_count FROM closed_deals
UNION ALL SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "order_id" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "order_id") AS distinct_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "customer_id" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "customer_id") AS distinct_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "order_status" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "order_status") AS distinct_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "order_purchase_timestamp" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "order_purchase_timestamp") AS distinct_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "order_approved_at" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "order_approved_at") AS distinct_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "order_delivered_carrier_date" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "order_delivered_carrier_date") AS distinct_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "order_delivered_customer_date" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "order_delivered_customer_date") AS distinct_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "order_estimated_delivery_date" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "order_estimated_delivery_date") AS distinct_count FROM shop_orders
UNION ALL SELECT 'order_payments' AS table_name, 'order_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "order_id" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "order_id") AS distinct_count FROM order_payments
UNION ALL SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "payment_sequential" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "payment_sequential") AS distinct_count FROM order_payments
UNION ALL SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "payment_type" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "payment_type") AS distinct_count FROM order_payments
UNION ALL SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "payment_installments" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "payment_installments") AS distinct_count FROM order_payments
UNION ALL SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "payment_value" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "payment_value") AS distinct_count FROM order_payments
UNION ALL SELECT 'order_items' AS table_name, 'order_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "order_id" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "order_id") AS distinct_count FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "order_item_id" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "order_item_id") AS distinct_count FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'product_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "product_id" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "product_id") AS distinct_count FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'seller_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "seller_id" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "seller_id") AS distinct_count FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "shipping_limit_date" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "shipping_limit_date") AS distinct_count FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'price' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "price" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "price") AS distinct_count FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'freight_value' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "freight_value" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "freight_value") AS distinct_count FROM order_items
UNION ALL SELECT 'buyers' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "customer_id" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "customer_id") AS distinct_count FROM buyers
UNION ALL SELECT 'buyers' AS table_name, 'customer_unique_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "customer_unique_id" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "customer_unique_id") AS distinct_count FROM buyers
UNION ALL SELECT 'buyers' AS table_name, 'customer_zip_code_prefix' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "customer_zip_code_prefix" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "customer_zip_code_prefix") AS distinct_count FROM buyers
UNION ALL SELECT 'buyers' AS table_name, 'customer_city' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "customer_city" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "customer_city") AS distinct_count FROM buyers
UNION ALL SELECT 'buyers' AS table_name, 'customer_state' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "customer_state" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "customer_state") AS distinct_count FROM buyers
UNION ALL SELECT 'sellers' AS table_name, 'seller_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "seller_id" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "seller_id") AS distinct_count FROM sellers
UNION ALL SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "seller_zip_code_prefix" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "seller_zip_code_prefix") AS distinct_count FROM sellers
UNION ALL SELECT 'sellers' AS table_name, 'seller_city' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "seller_city" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "seller_city") AS distinct_count FROM sellers
UNION ALL SELECT 'sellers' AS table_name, 'seller_state' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "seller_state" IS NULL) AS null_count, count(*) AS n, count(DISTINCT "seller_state") AS distinct_count FROM sellers
)
SELECT table_name, column_name, data_type, null_count,
       CAST(CAST((2 * CAST(null_count AS HUGEINT) * 10000 + n) // (2 * n) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) AS null_pct,
       distinct_count
FROM p
