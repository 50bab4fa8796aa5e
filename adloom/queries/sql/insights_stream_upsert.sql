SELECT campaign_id, adset_id, date_start,
       arg_max(account_id, age) AS account_id, arg_max(impressions, age) AS impressions, arg_max(reach, age) AS reach,
       arg_max(clicks, age) AS clicks, coalesce(arg_max(inline_link_clicks, age), 0) AS inline_link_clicks,
       arg_max(spend, age) AS spend, max(pull_date) AS last_pull, count(*) AS versions
FROM (SELECT *, row_number() OVER (ORDER BY pull_date, line_id) AS age FROM {{insight_records}})
WHERE status IN ('ok', 'superseded') AND report_level = 'adset' AND grain = 'daily' AND breakdown IS NULL
GROUP BY ALL
