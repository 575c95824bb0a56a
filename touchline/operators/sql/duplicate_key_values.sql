-- uses: events, touchpoints, leads, orders, mart_last_click, mart_first_click, mart_linear, mart_time_decay, mart_position_based, built_tables
SELECT * FROM duplicates
