staged_spend AS (
    SELECT DISTINCT booking_id, TRY_CAST(spend_date AS DATE) AS spend_date, lower(trim(channel, ' ')) AS acquisition_channel,
           COALESCE(CAST(spend AS DECIMAL(18, 2)), CAST(0 AS DECIMAL(18, 2))) AS spend
    FROM channel_spend
)
