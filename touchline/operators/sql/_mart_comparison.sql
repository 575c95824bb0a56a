mart_comparison AS (
    SELECT campaign_id, attribution_model, CAST(attributed_conversions AS DECIMAL(38, 2)) AS attributed_conversions,
           total_spend, cpa FROM mart_last_click
    UNION ALL SELECT campaign_id, attribution_model, CAST(attributed_conversions AS DECIMAL(38, 2)), total_spend, cpa
              FROM mart_first_click
    UNION ALL SELECT * FROM mart_linear
    UNION ALL SELECT * FROM mart_time_decay
    UNION ALL SELECT * FROM mart_position_based
)
