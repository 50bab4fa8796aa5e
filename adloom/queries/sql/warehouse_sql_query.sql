SELECT stage, account_id, count(*) AS row_count, count(DISTINCT campaign_id) AS campaigns,
       count(DISTINCT campaign_id) FILTER (campaign_id IN (SELECT campaign_id FROM media_plan)) AS planned_campaigns,
       sum(impressions)::BIGINT AS impressions, sum(spend) AS spend, max(date_start) AS last_date
FROM (SELECT 'before' AS stage, account_id, campaign_id, impressions, spend, date_start FROM stored_insights
      UNION ALL
      SELECT 'after', account_id, campaign_id, impressions, spend, date_start FROM {{current_pull}} WHERE target = 'adset_daily')
GROUP BY stage, account_id
