WITH records AS (
    SELECT target, file_id, (generate_subscripts(parsed, 1) - 1)::INT AS row_no, unnest(parsed) AS cells
    FROM (SELECT target, file_id, {{csv_records: csv_text}} AS parsed
          FROM report_registry JOIN {{files}} USING (report_id) JOIN {{download_clean_csv_export}} USING (file_id)
          WHERE route = 'download' AND is_latest)
)
SELECT target, file_id, row_no, col_no, column_name, long_value, double_value, date_value, time_value, text_value
FROM {{typed_cells: records}}
WHERE row_no > 0 AND len(cells) = len(names)
QUALIFY NOT bool_or(malformed) OVER (PARTITION BY file_id, row_no)
