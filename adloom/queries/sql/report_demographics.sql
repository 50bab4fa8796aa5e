SELECT dimension, account_id, campaign_id, ad_group_id, date,
       if(dimension = 'gender', {{gender: gender_code}}, {{age_range: age_code}}) AS segment, count(*) AS impressions
FROM (SELECT *, unnest(['gender', 'age_range']) AS dimension FROM {{recent_events}})
JOIN {{ads_active_accounts}} USING (account_id)
WHERE event_type = 'impression' AND date >= DATE '2024-02-10' AND campaign_id IS NOT NULL AND ad_group_id IS NOT NULL
GROUP BY ALL
