-- uses: events, touchpoints, mart_last_click, mart_first_click, mart_linear, mart_time_decay, mart_position_based, mart_comparison
SELECT campaign_id, CAST(count(*) AS INTEGER) AS models_crediting,
       CAST(min(attributed_conversions) AS DECIMAL(38, 2)) AS min_conversions,
       CAST(max(attributed_conversions) AS DECIMAL(38, 2)) AS max_conversions,
       CAST(max(attributed_conversions) - min(attributed_conversions) AS DECIMAL(38, 2)) AS spread,
       arg_min(attribution_model, (-attributed_conversions, attribution_model))
           FILTER (WHERE attributed_conversions IS NOT NULL) AS top_model
FROM mart_comparison
GROUP BY campaign_id
