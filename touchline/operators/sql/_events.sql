staged_events AS (
    SELECT
        CAST(uid AS VARCHAR) AS user_id,
        "timestamp" AS click_timestamp_rel,
        CAST(campaign AS VARCHAR) AS campaign_id,
        CAST(click AS INTEGER) AS is_click,
        CAST(COALESCE(conversion, 0) AS INTEGER) AS is_conversion_journey,
        CAST(COALESCE(attribution, 0) AS INTEGER) AS network_attribution,
        CAST(NULLIF(conversion_id, -1) AS VARCHAR) AS conversion_id,
        NULLIF(conversion_timestamp, -1) AS conversion_timestamp_rel,
        CAST(NULLIF(click_pos, -1) AS INTEGER) AS click_position,
        CAST(NULLIF(click_nb, -1) AS INTEGER) AS total_clicks_in_journey,
        COALESCE(CAST(cost AS DECIMAL(28, 12)), CAST(0 AS DECIMAL(28, 12))) AS click_cost,
        CAST(cpo AS DECIMAL(28, 12)) AS cost_per_order,
        NULLIF(time_since_last_click, -1) AS seconds_since_last_click,
        CAST(cat1 AS VARCHAR) AS category_1, CAST(cat2 AS VARCHAR) AS category_2,
        CAST(cat3 AS VARCHAR) AS category_3, CAST(cat4 AS VARCHAR) AS category_4,
        CAST(cat5 AS VARCHAR) AS category_5, CAST(cat6 AS VARCHAR) AS category_6,
        CAST(cat7 AS VARCHAR) AS category_7, CAST(cat8 AS VARCHAR) AS category_8,
        CAST(cat9 AS VARCHAR) AS category_9
    FROM ad_events
    WHERE uid IS NOT NULL AND "timestamp" IS NOT NULL
)
