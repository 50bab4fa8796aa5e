SELECT if(grouping(ad_group_id) = 0, 'adset', 'campaign') || if(grouping(date) = 0, '_daily', '_total') AS target,
       account_id, campaign_id, ad_group_id, date,
       count(*) FILTER (event_type = 'impression') AS impressions,
       count(DISTINCT user_id) FILTER (event_type = 'impression') AS reach, impressions / nullif(reach, 0) AS frequency,
       count(*) FILTER (event_type = 'click') AS clicks, count(DISTINCT user_id) FILTER (event_type = 'click') AS unique_clicks,
       count(*) FILTER (event_type = 'click' AND action_type = 'link_click') AS inline_link_clicks,
       coalesce(sum(cost_micros), 0) / 1e6 AS spend
FROM {{recent_events}} WHERE campaign_id IS NOT NULL
GROUP BY account_id, campaign_id, CUBE (ad_group_id, date)
HAVING grouping(ad_group_id) = 1 OR ad_group_id IS NOT NULL
