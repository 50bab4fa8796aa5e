WITH pulls AS (
    SELECT * FROM {{insight_records}} WHERE status = 'ok' AND report_level = 'adset' AND grain = 'daily' AND breakdown IS NULL
),
newest AS (
    SELECT arg_max(COLUMNS(*), pull_date),
           arg_max(unique_clicks, pull_date) FILTER (pull_date > (SELECT min(pull_date) FROM pulls)) AS later_unique_clicks
    FROM pulls GROUP BY pulls.record_key
)
SELECT coalesce(n.account_id, s.account_id) AS account_id,
       coalesce(n.account_name, s.account_name) AS account_name,
       coalesce(n.account_currency, s.account_currency) AS account_currency,
       coalesce(n.campaign_id, s.campaign_id) AS campaign_id,
       coalesce(n.campaign_name, s.campaign_name) AS campaign_name,
       coalesce(n.adset_id, s.adset_id) AS adset_id,
       coalesce(n.adset_name, s.adset_name) AS adset_name,
       coalesce(n.date_start, s.date_start) AS date_start,
       coalesce(n.date_stop, s.date_stop) AS date_stop,
       coalesce(n.impressions, s.impressions) AS impressions,
       coalesce(n.reach, s.reach) AS reach,
       coalesce(n.frequency, s.frequency) AS frequency,
       coalesce(n.clicks, s.clicks) AS clicks,
       if(s.account_id IS NULL, n.unique_clicks, n.later_unique_clicks) AS unique_clicks,
       coalesce(n.inline_link_clicks, s.inline_link_clicks, 0) AS inline_link_clicks,
       coalesce(n.spend, s.spend) AS spend,
       coalesce(n.video_play_actions, s.video_play_actions, 0) AS video_play_actions,
       coalesce(n.video_p25_watched_actions, s.video_p25_watched_actions, 0) AS video_p25_watched_actions,
       coalesce(n.video_p50_watched_actions, s.video_p50_watched_actions, 0) AS video_p50_watched_actions,
       coalesce(n.video_p75_watched_actions, s.video_p75_watched_actions, 0) AS video_p75_watched_actions,
       coalesce(n.video_p100_watched_actions, s.video_p100_watched_actions, 0) AS video_p100_watched_actions,
       coalesce(n.actions, s.actions) AS actions,
       CASE WHEN n.pull_date IS NULL OR n.pull_date < (SELECT max(pull_date) FROM pulls) THEN 'kept'
            WHEN s.account_id IS NULL AND (SELECT count(*) FROM pulls WHERE record_key = n.record_key) = 1 THEN 'inserted'
            ELSE 'updated' END AS merge_action,
       n.pull_date AS last_pull
FROM stored_insights s
FULL JOIN newest n ON s.campaign_id = n.campaign_id AND s.adset_id = n.adset_id AND s.date_start = n.date_start
