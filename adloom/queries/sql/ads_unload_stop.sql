SELECT script, dataset, table_name, token, client_name, client_id FROM resume_tokens WHERE script <> 'ads_unload'
UNION ALL
SELECT 'ads_unload', 'ads', report, token, client_name, client_id
FROM {{ads_work_list}}
JOIN (SELECT account_id, report, if(page_no = 1, 'CODE', page_token) AS token
      FROM ads_pages WHERE fetched_at > TIMESTAMP '2024-04-10 05:07:50'
      QUALIFY row_number() OVER (PARTITION BY account_id, report ORDER BY page_no, page_id) = 1) USING (account_id, report)
WHERE token <> ''
