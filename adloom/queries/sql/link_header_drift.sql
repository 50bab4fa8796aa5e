WITH headers AS (
    SELECT target, fetched_at::DATE AS day, cells
    FROM {{link_file_checks}} JOIN report_files USING (file_id) JOIN {{link_report_rows}} USING (file_id)
    WHERE outcome = 'ok' AND row_no = 0
)
SELECT target, col_no, regexp_replace(lower(coalesce(cell, '')), '[ _]', '', 'g') AS delivered,
       replace(column_name, '_', '') AS expected, count(*) AS entries, min(day) AS first_seen, max(day) AS last_seen
FROM {{typed_cells: headers}}
WHERE delivered <> expected
GROUP BY ALL
