SELECT 'main_metric_daily' AS target, client_id, ad_group_id, date, impressions FROM {{ads_main_metric_daily}}
UNION ALL SELECT 'demographic_gender', client_id, ad_group_id, date, impressions FROM {{ads_demographic_gender}}
UNION ALL SELECT 'demographic_age', client_id, ad_group_id, date, impressions FROM {{ads_demographic_age}}
