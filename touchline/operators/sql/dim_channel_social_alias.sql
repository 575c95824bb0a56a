-- uses: leads
SELECT channel_id, channel_key, channel_name,
       CASE WHEN channel_key = 'social' THEN 'Social Media' ELSE channel_label END AS channel_label,
       CASE WHEN channel_key = 'social' THEN 'Social' ELSE channel_type END AS channel_type
FROM channels
