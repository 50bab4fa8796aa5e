SELECT report_id, route, target, file_id, row_no, col_no, column_name, kind AS declared_type, cell AS value
FROM {{link_file_checks}} JOIN {{linked_cells}} USING (route, target, file_id)
WHERE outcome = 'bad_value' AND malformed
