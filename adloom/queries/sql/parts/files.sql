SELECT *, replace(body, chr(13) || chr(10), chr(10)) AS text,
       contains(body, 'No data returned by the reporting service') AS no_data,
       row_number() OVER (PARTITION BY report_id, layout ORDER BY fetched_at DESC, file_id DESC) = 1 AS is_latest
FROM report_files
