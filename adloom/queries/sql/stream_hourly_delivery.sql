SELECT account_id, campaign_id, date_trunc('hour', event_time) AS hour,
       count(*) FILTER (event_type = 'impression') AS impressions, count(*) FILTER (event_type = 'click') AS clicks,
       coalesce(sum(cost_micros), 0) / 1e6 AS spend
FROM {{events}}
WHERE campaign_id IS NOT NULL AND received_at BETWEEN event_time AND event_time + INTERVAL 24 HOUR
GROUP BY ALL
