-- uses: events, touchpoints, mart_last_click, mart_first_click, mart_linear, mart_time_decay, mart_position_based, mart_comparison
SELECT * FROM mart_comparison ORDER BY campaign_id ASC NULLS LAST, attribution_model ASC
