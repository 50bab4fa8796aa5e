SELECT account_id, campaign_id, ad_group_id, date, client_name, currency_code,
       count(*) FILTER (event_type = 'impression') AS impressions, count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'video_play') AS video_views, count(*) FILTER (event_type = 'conversion') AS conversions,
       coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros,
       count(*) FILTER (event_type = 'impression' AND viewable) AS active_view_impressions,
       coalesce(sum(action_value) FILTER (event_type = 'conversion'), 0) AS conversions_value,
       1000 * coalesce(sum(e.cost_micros), 0) / nullif(impressions, 0) AS average_cpm,
       active_view_impressions / nullif(count(viewable) FILTER (event_type = 'impression'), 0) AS active_view_viewability,
       count(*) FILTER (event_type = 'video_play' AND watched_pct >= 25) / nullif(video_views, 0) AS video_quartile_25_rate,
       count(*) FILTER (event_type = 'video_play' AND watched_pct >= 50) / nullif(video_views, 0) AS video_quartile_50_rate,
       count(*) FILTER (event_type = 'video_play' AND watched_pct >= 75) / nullif(video_views, 0) AS video_quartile_75_rate,
       count(*) FILTER (event_type = 'video_play' AND watched_pct >= 100) / nullif(video_views, 0) AS video_quartile_100_rate
FROM {{recent_events}} e JOIN {{ads_active_accounts}} USING (account_id)
WHERE campaign_id IS NOT NULL AND ad_group_id IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
