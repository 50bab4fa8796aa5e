SELECT *, CASE WHEN main_impressions IS NULL THEN 'no_main'
               WHEN gender_impressions IS NULL OR age_impressions IS NULL THEN 'no_breakdown'
               WHEN main_impressions = gender_impressions AND main_impressions = age_impressions THEN 'match'
               ELSE 'mismatch' END AS status
FROM (SELECT ad_group_id, date,
             (sum(impressions) FILTER (target = 'main_metric_daily'))::BIGINT AS main_impressions,
             (sum(impressions) FILTER (target = 'demographic_gender'))::BIGINT AS gender_impressions,
             (sum(impressions) FILTER (target = 'demographic_age'))::BIGINT AS age_impressions
      FROM {{unloaded_rows}} WHERE ad_group_id IS NOT NULL AND date >= DATE '2024-02-10' GROUP BY ALL)
