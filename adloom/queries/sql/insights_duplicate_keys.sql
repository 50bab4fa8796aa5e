SELECT pull_date, report_level, grain, record_key, count(*) AS copies, min(line_id) AS first_line, max(line_id) AS last_line,
       count(DISTINCT (impressions, reach, clicks, spend)) > 1 AS conflicting
FROM {{insight_records}} WHERE breakdown IS NULL AND status IN ('ok', 'superseded')
GROUP BY ALL HAVING count(*) > 1
