WITH s AS (
    SELECT (SELECT count(*) FROM (SELECT DISTINCT mql_id FROM mql_leads WHERE mql_id IS NOT NULL
                                  INTERSECT SELECT DISTINCT mql_id FROM closed_deals)) AS shared_keys,
           (SELECT count(*) FROM mql_leads) AS denominator
)
SELECT shared_keys, denominator,
       CASE WHEN denominator = 0 THEN NULL ELSE CAST(CAST(
           (2 * CAST(shared_keys AS HUGEINT) * 1000 + denominator) // (2 * denominator) AS DECIMAL(38, 0)) * 0.1
           AS DECIMAL(38, 1)) END AS match_rate_pct
FROM s
