SELECT account_id, campaign_id, date, count(*) FILTER (event_type = 'impression') AS impressions,
       count(DISTINCT user_id) FILTER (event_type = 'impression') AS reach, impressions / nullif(reach, 0) AS frequency,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'click' AND action_type = 'link_click') AS inline_link_clicks,
       coalesce(sum(cost_micros), 0) / 1e6 AS spend
FROM {{events}} WHERE campaign_id IS NOT NULL GROUP BY 1, 2, 3
