SELECT campaign_name, account_id, campaign_cm, string_agg(campaign_id::VARCHAR, ',' ORDER BY campaign_id) AS campaign_ids
FROM media_plan JOIN (SELECT DISTINCT campaign_id, account_id FROM stored_insights) USING (campaign_id)
WHERE vendor IN ('social', 'social_reseller') AND end_date > DATE '2024-01-11'
GROUP BY ALL
