SELECT min(declared_monthly_revenue) AS min_value, max(declared_monthly_revenue) AS max_value,
       count(*) FILTER (WHERE declared_monthly_revenue IS NULL) AS null_count
FROM closed_deals
