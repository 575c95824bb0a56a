SELECT 'ad_events' AS table_name, 'OK' AS status, count(*) AS row_count, CAST(22 AS INTEGER) AS column_count FROM ad_events
UNION ALL SELECT 'mql_leads', 'OK', count(*), 4 FROM mql_leads
UNION ALL SELECT 'closed_deals', 'OK', count(*), 9 FROM closed_deals
UNION ALL SELECT 'shop_orders', 'OK', count(*), 8 FROM shop_orders
UNION ALL SELECT 'order_items', 'OK', count(*), 7 FROM order_items
UNION ALL SELECT 'order_payments', 'OK', count(*), 5 FROM order_payments
UNION ALL SELECT 'buyers', 'OK', count(*), 5 FROM buyers
UNION ALL SELECT 'sellers', 'OK', count(*), 4 FROM sellers
