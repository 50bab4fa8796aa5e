WITH saved AS (SELECT * FROM resume_tokens WHERE script = 'ads_unload'),
work AS {{ads_work_list}},
winners AS (
    SELECT client_id, table_name AS report, token FROM saved WHERE dataset = 'ads'
    QUALIFY row_number() OVER (PARTITION BY client_id, table_name ORDER BY saved_at, token NULLS LAST) = 1
),
items AS (
    SELECT work.*, token, token IN ('CODE', '') AS whole FROM work JOIN winners USING (client_id, report)
    UNION ALL
    SELECT *, NULL, true FROM work WHERE NOT EXISTS (SELECT * FROM saved)
),
owed AS (
    SELECT DISTINCT i.account_id, i.report, page_id, page_no
    FROM items i JOIN ads_pages p USING (account_id, report)
    WHERE whole OR page_no >= (SELECT min(q.page_no) FROM ads_pages q
                               WHERE q.account_id = i.account_id AND q.report = i.report AND q.page_token = i.token)
)
SELECT account_id, report, token, min(page_no) AS first_page, count(DISTINCT page_id) AS pages,
       count(*) FILTER (date BETWEEN date_from AND date_to) AS rows_appended
FROM items LEFT JOIN owed USING (account_id, report)
LEFT JOIN (SELECT page_id, date FROM {{page_records}}) USING (page_id)
GROUP BY ALL
