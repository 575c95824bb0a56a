-- uses: leads
WITH per_lead AS (
    SELECT strftime(first_contact_date, '%Y-%m') AS cohort_month, acquisition_channel, mql_id,
           bool_or(is_closed) AS closed, sum(days_to_close) AS days_sum, count(days_to_close) AS days_n
    FROM fact_leads GROUP BY ALL
),
g AS (
    SELECT cohort_month, acquisition_channel, count(*) AS leads, count(*) FILTER (WHERE closed) AS closed_leads,
           sum(days_sum) AS days_sum, sum(days_n) AS days_n
    FROM per_lead GROUP BY ALL
)
SELECT cohort_month, acquisition_channel, CAST(leads AS BIGINT) AS leads, CAST(closed_leads AS BIGINT) AS closed_leads,
       CAST(CAST((2 * CAST(closed_leads AS HUGEINT) * 10000 + leads) // (2 * leads) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(38, 2)) AS conversion_rate_pct,
       CASE WHEN days_n = 0 THEN NULL ELSE CAST(CAST(
           sign(days_sum) * ((2 * abs(CAST(days_sum AS HUGEINT)) * 10 + days_n) // (2 * days_n)) AS DECIMAL(38, 0)) * 0.1
           AS DECIMAL(38, 1)) END AS avg_days_to_close
FROM g
