WITH rel AS (
    SELECT 'closed_deals.mql_id -> mql_leads.mql_id' AS relation, d.mql_id AS k,
           d.mql_id IN (SELECT mql_id FROM mql_leads WHERE mql_id IS NOT NULL) AS found
    FROM closed_deals d WHERE d.mql_id IS NOT NULL
    UNION ALL
    SELECT 'order_payments.order_id -> shop_orders.order_id', p.order_id,
           p.order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
    FROM order_payments p WHERE p.order_id IS NOT NULL
    UNION ALL
    SELECT 'order_items.order_id -> shop_orders.order_id', i.order_id,
           i.order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
    FROM order_items i WHERE i.order_id IS NOT NULL
    UNION ALL
    SELECT 'closed_deals.seller_id -> sellers.seller_id', d.seller_id,
           d.seller_id IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)
    FROM closed_deals d WHERE d.seller_id IS NOT NULL
    UNION ALL
    SELECT 'order_items.seller_id -> sellers.seller_id', i.seller_id,
           i.seller_id IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)
    FROM order_items i WHERE i.seller_id IS NOT NULL
)
SELECT relation, count(*) AS child_rows, count(*) FILTER (WHERE NOT found) AS orphan_rows,
       count(DISTINCT k) FILTER (WHERE NOT found) AS orphan_keys
FROM rel GROUP BY relation
