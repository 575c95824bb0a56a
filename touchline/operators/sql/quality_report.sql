-- uses: events, touchpoints, leads, orders, mart_last_click, mart_first_click, mart_linear, mart_time_decay, mart_position_based, built_tables
WITH checks AS (
    SELECT k.table_name, k.column_name, 'unique' AS "check",
           (SELECT count(*) FROM duplicates d WHERE d.table_name = k.table_name AND d.column_name = k.column_name)
               AS failures
    FROM (SELECT DISTINCT table_name, column_name FROM key_values) k
    UNION ALL
    SELECT table_name, column_name, 'not_null', count(*) FILTER (WHERE value IS NULL)
    FROM key_values GROUP BY table_name, column_name
    UNION ALL SELECT 'fact_touchpoints', 'user_id', 'not_null', count(*) FILTER (WHERE user_id IS NULL) FROM touchpoints
    UNION ALL SELECT 'fact_touchpoints', 'click_cost', 'not_null', count(*) FILTER (WHERE click_cost IS NULL)
              FROM touchpoints
    UNION ALL SELECT 'attribution_last_click', 'attribution_model', 'not_null', count(*) FILTER (WHERE attribution_model IS NULL)
              FROM mart_last_click
)
SELECT table_name, column_name, "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
