staged_leads AS (
    SELECT mql_id, TRY_CAST(first_contact_date AS DATE) AS first_contact_date, landing_page_id,
           lower(trim(origin, ' ')) AS acquisition_channel
    FROM mql_leads WHERE mql_id IS NOT NULL
),
staged_deals AS (
    SELECT mql_id, seller_id, CAST(TRY_CAST(won_date AS TIMESTAMP) AS DATE) AS won_date,
           lower(trim(business_segment, ' ')) AS business_segment, lower(trim(lead_type, ' ')) AS lead_type,
           lower(trim(lead_behaviour_profile, ' ')) AS lead_behaviour_profile,
           lower(trim(business_type, ' ')) AS business_type,
           CAST(round(declared_product_catalog_size) AS INTEGER) AS declared_catalog_size,
           COALESCE(CAST(declared_monthly_revenue AS DECIMAL(18, 2)), CAST(0 AS DECIMAL(18, 2))) AS declared_monthly_revenue_brl
    FROM closed_deals WHERE mql_id IS NOT NULL
),
channels AS (
    SELECT md5(channel_key) AS channel_id, channel_key, channel_key AS channel_name,
           CASE channel_key
               WHEN 'organic_search' THEN 'Organic Search' WHEN 'paid_search' THEN 'Paid Search'
               WHEN 'social_media' THEN 'Social Media' WHEN 'email' THEN 'Email' WHEN 'referral' THEN 'Referral'
               WHEN 'direct_traffic' THEN 'Direct' WHEN 'unknown' THEN 'Unknown'
               ELSE array_to_string(list_transform(
                        regexp_extract_all(replace(channel_key, '_', ' '), '[[:alnum:]]+|[^[:alnum:]]+'),
                        lambda x: CASE WHEN regexp_matches(x, '^[[:alnum:]]')
                                  THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')
           END AS channel_label,
           CASE WHEN channel_key IN ('organic_search', 'referral', 'direct_traffic') THEN 'Owned / Earned'
                WHEN channel_key = 'paid_search' THEN 'Paid' WHEN channel_key = 'social_media' THEN 'Social'
                WHEN channel_key = 'email' THEN 'CRM' ELSE 'Other' END AS channel_type
    FROM (SELECT DISTINCT acquisition_channel AS channel_key FROM staged_leads WHERE acquisition_channel IS NOT NULL)
),
fact_leads AS (
    SELECT l.mql_id, l.first_contact_date AS date_id, l.first_contact_date, l.acquisition_channel, c.channel_id,
           d.seller_id, d.won_date, d.business_segment, d.lead_type, d.lead_behaviour_profile, d.business_type,
           d.declared_catalog_size, d.declared_monthly_revenue_brl,
           d.mql_id IS NOT NULL AS is_closed,
           CAST(d.won_date - l.first_contact_date AS INTEGER) AS days_to_close
    FROM staged_leads l
    LEFT JOIN staged_deals d ON d.mql_id = l.mql_id
    LEFT JOIN channels c ON c.channel_key = l.acquisition_channel
)
