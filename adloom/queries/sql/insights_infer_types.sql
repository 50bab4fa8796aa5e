SELECT *, CASE WHEN present = 0 THEN 'string' WHEN whole_values = present THEN 'bigint'
               WHEN decimal_values = present THEN 'double' ELSE 'string' END AS inferred_type
FROM (SELECT report_level, grain, column_name, count(j ->> column_name) AS present,
             count({{whole_number: j ->> column_name}}) AS whole_values,
             count({{decimal: j ->> column_name}}) AS decimal_values
      FROM (SELECT *, unnest(['account_id', 'account_name', 'account_currency', 'campaign_id', 'campaign_name', 'adset_id',
                              'adset_name', 'date_start', 'date_stop', 'impressions', 'reach', 'frequency', 'clicks',
                              'unique_clicks', 'inline_link_clicks', 'spend']) AS column_name
            FROM {{insight_objects}} WHERE j IS NOT NULL)
      GROUP BY ALL)
