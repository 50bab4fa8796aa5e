SELECT line_id, status, record_key, account_id, account_name, account_currency, campaign_id, campaign_name,
       adset_id, adset_name, date_start, date_stop, impressions, reach, frequency, clicks, unique_clicks,
       inline_link_clicks, spend, COLUMNS('^video_')
FROM {{insight_records}}
