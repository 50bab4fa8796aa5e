SELECT account_id, words AS keyword, sum(cost)::BIGINT AS cost_micros,
       count(*) FILTER (event_type = 'impression') AS impressions, count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'conversion') AS conversions, sum(cost) / nullif(clicks, 0) AS average_cpc
FROM (SELECT account_id, event_type, cost_micros AS cost,
             array_to_string(regexp_extract_all(lower(keyword), '[^ \t\r\n]+'), ' ') AS words
      FROM {{recent_events}} JOIN {{ads_active_accounts}} USING (account_id) WHERE date >= DATE '2024-03-21')
WHERE words <> ''
GROUP BY 1, 2 HAVING sum(cost) > 0
