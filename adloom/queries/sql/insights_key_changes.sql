SELECT campaign_id, adset_id, date_start,
       CASE WHEN s.account_id IS NULL THEN 'new_only' WHEN n.account_id IS NULL THEN 'stored_only' ELSE 'both' END AS presence,
       concat(coalesce(n.account_id, s.account_id), campaign_id, adset_id, date_start) AS plain_key,
       coalesce(s.copies, 0) AS stored_rows, s.impressions AS stored_impressions, n.impressions AS new_impressions,
       n.impressions - s.impressions AS impressions_change
FROM (SELECT campaign_id, adset_id, date_start, min(account_id) AS account_id, count(*) AS copies,
             max(impressions) AS impressions
      FROM stored_insights GROUP BY ALL) s
FULL JOIN (SELECT * FROM {{current_pull}} WHERE target = 'adset_daily') n USING (campaign_id, adset_id, date_start)
