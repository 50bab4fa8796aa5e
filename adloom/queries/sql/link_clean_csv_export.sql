SELECT file_id, data_lines, column_list IS NOT NULL AS header_replaced,
       array_to_string([coalesce(column_list, lines[1])] || lines[2:if(data_lines > 1, data_lines, data_lines + 1)], chr(10))
           AS csv_text
FROM (SELECT *, string_split(text, chr(10)) AS lines, (list_position(lines[2:] || [''], '') - 1)::BIGINT AS data_lines
      FROM {{files}} WHERE layout = 'dv' AND body <> '' AND NOT no_data)
LEFT JOIN (SELECT report_id, arg_min(target, route) AS target FROM report_registry
           WHERE route IN ('link', 'link_append') GROUP BY 1) USING (report_id)
LEFT JOIN target_tables USING (target)
