WITH pull AS {{current_pull}}
SELECT target, record_key, account_id, account_name, account_currency, campaign_id, campaign_name,
       if(report_level = 'adset', adset_id, NULL) AS adset_id, if(report_level = 'adset', adset_name, NULL) AS adset_name,
       date_start, date_stop, impressions, reach, frequency, clicks, unique_clicks,
       coalesce(inline_link_clicks, 0) AS inline_link_clicks, spend, coalesce(COLUMNS('^video_'), 0), actions
FROM pull
WHERE target IN ('adset_daily', 'adset_total', 'campaign_daily', 'campaign_total')
  AND account_id IN (SELECT account_id FROM pull WHERE target = 'adset_daily')
