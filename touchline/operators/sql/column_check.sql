WITH expected(pos, raw_column, staged_column) AS (
    VALUES (1, 'uid', 'user_id'), (2, 'timestamp', 'click_timestamp_rel'), (3, 'campaign', 'campaign_id'),
           (4, 'click', 'is_click'), (5, 'conversion', 'is_conversion_journey'),
           (6, 'attribution', 'network_attribution'), (7, 'conversion_id', 'conversion_id'),
           (8, 'conversion_timestamp', 'conversion_timestamp_rel'), (9, 'click_pos', 'click_position'),
           (10, 'click_nb', 'total_clicks_in_journey'), (11, 'cost', 'click_cost'), (12, 'cpo', 'cost_per_order'),
           (13, 'time_since_last_click', 'seconds_since_last_click'),
           (14, 'cat1', 'category_1'), (15, 'cat2', 'category_2'), (16, 'cat3', 'category_3'),
           (17, 'cat4', 'category_4'), (18, 'cat5', 'category_5'), (19, 'cat6', 'category_6'),
           (20, 'cat7', 'category_7'), (21, 'cat8', 'category_8'), (22, 'cat9', 'category_9')
),
present AS (
    SELECT lower(column_name) AS name FROM information_schema.columns WHERE table_name = 'ad_events'
)
SELECT raw_column, staged_column,
       CASE WHEN raw_column IN (SELECT name FROM present) THEN 'OK' ELSE 'MISSING' END AS status
FROM expected
UNION ALL
SELECT name, NULL, 'EXTRA' FROM present WHERE name NOT IN (SELECT raw_column FROM expected)
