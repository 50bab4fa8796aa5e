SELECT account_id, date_start, count(*) AS row_count, sum(impressions)::BIGINT AS impressions, sum(spend) AS spend, refreshed
FROM (SELECT account_id, date_start, impressions, spend, false AS refreshed FROM stored_insights
      UNION ALL
      SELECT account_id, date_start, impressions, spend, true FROM {{current_pull}} WHERE target = 'adset_daily')
WHERE refreshed = (date_start BETWEEN DATE '2024-03-27' AND DATE '2024-04-09')
GROUP BY ALL
