-- uses: leads
SELECT mql_id, seller_id, won_date, business_segment, lead_type, lead_behaviour_profile, business_type,
       declared_catalog_size, declared_monthly_revenue_brl
FROM staged_deals
