WITH cols AS (SELECT table_name, lower(column_name) AS name FROM information_schema.columns),
tabs AS (SELECT DISTINCT table_name FROM cols),
checks(check_name, passed) AS (
    SELECT 'clickstream_found', EXISTS (SELECT 1 FROM tabs WHERE table_name = 'ad_events')
    UNION ALL SELECT 'clickstream_columns', (SELECT count(DISTINCT name) FROM cols WHERE table_name = 'ad_events' AND name IN (
        'uid', 'timestamp', 'campaign', 'click', 'conversion', 'attribution', 'conversion_id', 'conversion_timestamp',
        'click_pos', 'click_nb', 'cost', 'cpo', 'time_since_last_click',
        'cat1', 'cat2', 'cat3', 'cat4', 'cat5', 'cat6', 'cat7', 'cat8', 'cat9')) = 22
    UNION ALL SELECT 'table_mql_leads', EXISTS (SELECT 1 FROM tabs WHERE table_name = 'mql_leads')
    UNION ALL SELECT 'table_closed_deals', EXISTS (SELECT 1 FROM tabs WHERE table_name = 'closed_deals')
    UNION ALL SELECT 'table_shop_orders', EXISTS (SELECT 1 FROM tabs WHERE table_name = 'shop_orders')
    UNION ALL SELECT 'table_order_items', EXISTS (SELECT 1 FROM tabs WHERE table_name = 'order_items')
    UNION ALL SELECT 'table_order_payments', EXISTS (SELECT 1 FROM tabs WHERE table_name = 'order_payments')
    UNION ALL SELECT 'origin_column', EXISTS (SELECT 1 FROM cols WHERE table_name = 'mql_leads' AND name = 'origin')
    UNION ALL SELECT 'mql_id_columns',
        EXISTS (SELECT 1 FROM cols WHERE table_name = 'mql_leads' AND name = 'mql_id')
        AND EXISTS (SELECT 1 FROM cols WHERE table_name = 'closed_deals' AND name = 'mql_id')
)
SELECT check_name, passed FROM checks
UNION ALL SELECT 'all_checks', bool_and(passed) FROM checks
