SELECT 'ad_events' AS table_name, count(*) FILTER (WHERE uid IS NULL OR "timestamp" IS NULL) AS rejected_rows,
       count(*) FILTER (WHERE uid IS NOT NULL AND "timestamp" IS NOT NULL) AS kept_rows FROM ad_events
UNION ALL SELECT 'mql_leads', count(*) FILTER (WHERE mql_id IS NULL), count(mql_id) FROM mql_leads
UNION ALL SELECT 'closed_deals', count(*) FILTER (WHERE mql_id IS NULL), count(mql_id) FROM closed_deals
UNION ALL SELECT 'shop_orders', count(*) FILTER (WHERE order_id IS NULL), count(order_id) FROM shop_orders
UNION ALL SELECT 'order_payments', count(*) FILTER (WHERE order_id IS NULL), count(order_id) FROM order_payments
UNION ALL SELECT 'order_items', count(*) FILTER (WHERE order_id IS NULL), count(order_id) FROM order_items
