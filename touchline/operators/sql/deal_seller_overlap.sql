WITH s AS (
    SELECT (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM closed_deals WHERE seller_id IS NOT NULL
                                  INTERSECT SELECT DISTINCT seller_id FROM sellers)) AS shared_keys,
           (SELECT count(DISTINCT seller_id) FROM closed_deals) AS denominator
)
SELECT shared_keys, denominator,
       CASE WHEN denominator = 0 THEN NULL ELSE CAST(
           (2 * CAST(shared_keys AS HUGEINT) * 100 + denominator) // (2 * denominator) AS DECIMAL(38, 0)) END
           AS match_rate_pct
FROM s
