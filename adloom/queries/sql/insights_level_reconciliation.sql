SELECT campaign_id, adset_daily, adset_total, campaign_daily, campaign_total,
       greatest(adset_daily, adset_total, campaign_daily, campaign_total)
           - least(adset_daily, adset_total, campaign_daily, campaign_total) AS spread,
       CASE WHEN adset_daily + adset_total + campaign_daily + campaign_total IS NULL THEN 'incomplete'
            WHEN spread > 0 THEN 'mismatch' ELSE 'match' END AS status,
       reach_overcount
FROM (SELECT campaign_id,
             (sum(impressions) FILTER (target = 'adset_daily'))::BIGINT AS adset_daily,
             (sum(impressions) FILTER (target = 'adset_total'))::BIGINT AS adset_total,
             (sum(impressions) FILTER (target = 'campaign_daily'))::BIGINT AS campaign_daily,
             (sum(impressions) FILTER (target = 'campaign_total'))::BIGINT AS campaign_total,
             sum(reach) FILTER (target = 'campaign_daily')
                 / nullif(sum(reach) FILTER (target = 'campaign_total'), 0) AS reach_overcount
      FROM {{insights_refresh_job}} GROUP BY 1)
