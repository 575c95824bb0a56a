touchpoints AS (
    SELECT
        md5(concat_ws('-',
            COALESCE(user_id, '_dbt_utils_surrogate_key_null_'),
            COALESCE(CAST(click_timestamp_rel AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
            COALESCE(campaign_id, '_dbt_utils_surrogate_key_null_'))) AS touchpoint_id,
        user_id, campaign_id, click_timestamp_rel, click_position, total_clicks_in_journey, click_cost,
        seconds_since_last_click, is_conversion_journey, conversion_id, conversion_timestamp_rel,
        cost_per_order, network_attribution,
        category_1, category_2, category_3, category_4, category_5, category_6, category_7, category_8, category_9
    FROM staged_events
    WHERE is_click = 1
)
