dim_date AS (
    SELECT CAST(d AS DATE) AS date_id FROM range(DATE '2016-01-01', DATE '2020-01-01', INTERVAL 1 DAY) t(d)
),
fact_conversions AS (
    SELECT user_id, conversion_id FROM touchpoints
    WHERE is_conversion_journey = 1 AND conversion_id IS NOT NULL GROUP BY user_id, conversion_id
),
campaign_cpa AS (SELECT DISTINCT campaign_id FROM touchpoints),
channel_funnel AS (SELECT DISTINCT acquisition_channel FROM fact_leads),
channel_value AS (SELECT DISTINCT acquisition_channel FROM fact_leads WHERE is_closed),
key_values AS (
    SELECT 'dim_date' AS table_name, 'date_id' AS column_name, CAST(date_id AS VARCHAR) AS value FROM dim_date
    UNION ALL SELECT 'dim_channel', 'channel_id', channel_id FROM channels
    UNION ALL SELECT 'dim_channel', 'channel_key', channel_key FROM channels
    UNION ALL SELECT 'fact_touchpoints', 'touchpoint_id', touchpoint_id FROM touchpoints
    UNION ALL SELECT 'fact_conversions', 'conversion_id', conversion_id FROM fact_conversions
    UNION ALL SELECT 'fact_orders', 'order_id', order_id FROM fact_orders
    UNION ALL SELECT 'fact_leads', 'mql_id', mql_id FROM fact_leads
    UNION ALL SELECT 'attribution_last_click', 'campaign_id', campaign_id FROM mart_last_click
    UNION ALL SELECT 'attribution_first_click', 'campaign_id', campaign_id FROM mart_first_click
    UNION ALL SELECT 'attribution_linear', 'campaign_id', campaign_id FROM mart_linear
    UNION ALL SELECT 'attribution_time_decay', 'campaign_id', campaign_id FROM mart_time_decay
    UNION ALL SELECT 'attribution_position_based', 'campaign_id', campaign_id FROM mart_position_based
    UNION ALL SELECT 'campaign_cpa', 'campaign_id', campaign_id FROM campaign_cpa
    UNION ALL SELECT 'channel_funnel', 'acquisition_channel', acquisition_channel FROM channel_funnel
    UNION ALL SELECT 'channel_value', 'acquisition_channel', acquisition_channel FROM channel_value
),
duplicates AS (
    SELECT table_name, column_name, value, count(*) AS occurrences
    FROM key_values WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
)
