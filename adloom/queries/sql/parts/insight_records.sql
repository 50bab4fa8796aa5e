WITH typed AS (
    SELECT *,
           {{whole_number: j ->> 'account_id'}} AS account_id,
           j ->> 'account_name' AS account_name,
           j ->> 'account_currency' AS account_currency,
           {{whole_number: j ->> 'campaign_id'}} AS campaign_id,
           j ->> 'campaign_name' AS campaign_name,
           {{whole_number: j ->> 'adset_id'}} AS adset_id,
           j ->> 'adset_name' AS adset_name,
           {{date: j ->> 'date_start'}} AS date_start,
           {{date: j ->> 'date_stop'}} AS date_stop,
           {{whole_number: j ->> 'impressions'}} AS impressions,
           {{whole_number: j ->> 'reach'}} AS reach,
           {{decimal: j ->> 'frequency'}} AS frequency,
           {{whole_number: j ->> 'clicks'}} AS clicks,
           {{whole_number: j ->> 'unique_clicks'}} AS unique_clicks,
           {{whole_number: j ->> 'inline_link_clicks'}} AS inline_link_clicks,
           {{decimal: j ->> 'spend'}} AS spend,
           {{decimal: j ->> '$.video_play_actions[0].value'}} AS video_play_actions,
           {{decimal: j ->> '$.video_p25_watched_actions[0].value'}} AS video_p25_watched_actions,
           {{decimal: j ->> '$.video_p50_watched_actions[0].value'}} AS video_p50_watched_actions,
           {{decimal: j ->> '$.video_p75_watched_actions[0].value'}} AS video_p75_watched_actions,
           {{decimal: j ->> '$.video_p100_watched_actions[0].value'}} AS video_p100_watched_actions,
           CASE WHEN json_type(j, '$.actions') = 'ARRAY' THEN [{
               'action_type': coalesce(a ->> 'action_type', 'link_click_null'),
               'value': {{whole_number: coalesce(a ->> 'value', '0')}},
               'PC': {{decimal: coalesce(a ->> '1d_click', '0')}},
               'PV': {{decimal: coalesce(a ->> '1d_view', '0')}}
           } FOR a IN json_extract(j, '$.actions[*]')] END AS actions
    FROM {{insight_objects}}
),
keyed AS (
    SELECT *, campaign_id || if(report_level = 'adset', '_' || adset_id, '') || strftime(date_start, '_%Y_%m_%d') AS record_key
    FROM typed
)
SELECT *, CASE WHEN j IS NULL THEN 'unreadable'
               WHEN record_key IS NULL OR account_id IS NULL THEN 'no_key'
               WHEN breakdown IS NULL AND line_id < max(line_id) FILTER (account_id IS NOT NULL)
                    OVER (PARTITION BY pull_date, report_level, grain, breakdown, record_key) THEN 'superseded'
               ELSE 'ok' END AS status
FROM keyed
