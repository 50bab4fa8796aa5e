SELECT breakdown, campaign_id, segment_1, segment_2, count(*) FILTER (event_type = 'impression') AS impressions,
       count(DISTINCT user_id) FILTER (event_type = 'impression') AS reach,
       count(*) FILTER (event_type = 'click') AS clicks, coalesce(sum(cost_micros), 0) / 1e6 AS spend
FROM (SELECT *, unnest(['demography', 'device', 'geo']) AS breakdown,
             unnest([gender_code, device_platform, country]) AS segment_1, unnest([age_code, NULL, region_name]) AS segment_2
      FROM {{recent_events}} WHERE campaign_id IS NOT NULL)
GROUP BY 1, 2, 3, 4
