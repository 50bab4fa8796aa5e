SELECT report_id, route, target, file_id, fetched_at, is_latest, coalesce(last_row, 0)::BIGINT AS data_rows,
       CASE WHEN file_id IS NULL THEN 'no_file' WHEN no_data THEN 'no_data' WHEN data_rows = 0 THEN 'no_rows'
            WHEN names IS NULL THEN 'no_columns' WHEN header <> len(names) OR widest > len(names) THEN 'column_count'
            WHEN malformed THEN 'bad_value' ELSE 'ok' END AS outcome
FROM report_registry
LEFT JOIN {{typed_targets}} USING (target)
LEFT JOIN (SELECT * FROM {{files}} WHERE layout = 'dv') USING (report_id)
LEFT JOIN (SELECT file_id, max(row_no) AS last_row, max(len(cells)) AS widest, max(len(cells)) FILTER (row_no = 0) AS header
           FROM {{link_report_rows}} GROUP BY 1) USING (file_id)
LEFT JOIN (SELECT route, file_id, bool_or(malformed) AS malformed FROM {{linked_cells}} GROUP BY 1, 2) USING (route, file_id)
WHERE route IN ('link', 'link_append')
