SELECT campaign_id, count(*) FILTER (event_type = 'impression') AS impressions,
       count(*) FILTER (event_type = 'video_play') AS plays,
       count(*) FILTER (event_type = 'video_play' AND watched_pct >= 25) AS p25,
       count(*) FILTER (event_type = 'video_play' AND watched_pct >= 50) AS p50,
       count(*) FILTER (event_type = 'video_play' AND watched_pct >= 75) AS p75,
       count(*) FILTER (event_type = 'video_play' AND watched_pct >= 100) AS p100,
       plays / nullif(impressions, 0) AS play_rate, p100 / plays AS completion_rate,
       coalesce(sum(cost_micros), 0) / 1e6 / nullif(p100, 0) AS cost_per_completion
FROM {{recent_events}} WHERE campaign_id IS NOT NULL
GROUP BY 1 HAVING plays > 0
