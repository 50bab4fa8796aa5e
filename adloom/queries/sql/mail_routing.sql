WITH judged AS (
    SELECT *, CASE WHEN file_stem IS NULL THEN 'no_file' WHEN file_date IS NULL THEN 'bad_filename_time'
                   WHEN report_name IS NULL THEN 'bad_report_name' WHEN report_id IS NULL THEN 'no_report_id'
                   WHEN body_stem <> file_stem THEN 'name_mismatch' WHEN route IS NULL THEN 'unknown_report'
                   WHEN file_date <> DATE '2024-04-10' THEN 'stale' WHEN file_hour > 17 THEN 'late' ELSE 'fresh' END AS status
    FROM {{mail_message_metadata}}
    LEFT JOIN (SELECT * FROM report_registry WHERE {{route_priority: route}} > 0
               QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY {{route_priority: route}}) = 1) USING (report_id)
)
SELECT message_id, report_id, file_date, file_hour, status, route, target, replace(target, '!_', '') AS table_name,
       CASE WHEN route IN ('cm', 'top') THEN 'cm_morning' WHEN route = 'floodlight' THEN 'frequency_cm'
            ELSE 'dv_morning' END AS dataset
FROM judged WHERE status IN ('fresh', 'late', 'stale')
UNION ALL BY NAME
SELECT message_id, report_id, file_date, file_hour, status FROM judged WHERE status NOT IN ('fresh', 'late', 'stale')
