SELECT client_id, report, tokens, first_saved_at,
       CASE WHEN count(account_id) = 0 THEN 'no_item' WHEN bool_or(token IN ('CODE', '')) THEN 'from_start'
            WHEN sum(pages) > 0 THEN 'resumable' ELSE 'expired' END AS state,
       min(first_page) FILTER (token NOT IN ('CODE', '')) AS from_page
FROM (SELECT client_id, table_name AS report, count(*) AS tokens, min(saved_at) AS first_saved_at
      FROM resume_tokens WHERE script = 'ads_unload' AND dataset = 'ads' GROUP BY ALL)
LEFT JOIN (SELECT * FROM {{ads_unload_resume}} JOIN {{ads_active_accounts}} USING (account_id)) USING (client_id, report)
GROUP BY ALL
