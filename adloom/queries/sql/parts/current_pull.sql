SELECT *, report_level || '_' || grain AS target FROM {{insight_records}}
WHERE status = 'ok' AND breakdown IS NULL AND pull_date = DATE '2024-04-10'
