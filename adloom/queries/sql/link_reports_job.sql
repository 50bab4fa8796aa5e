SELECT target, route, file_id, row_no, col_no, column_name, long_value, double_value, date_value, time_value, text_value
FROM {{linked_cells}}
JOIN (SELECT route, file_id FROM {{linked_outcomes}} WHERE is_latest AND outcome = 'ok'
      QUALIFY route = 'link_append' OR row_number() OVER (PARTITION BY route, target ORDER BY fetched_at DESC, file_id DESC) = 1
) USING (route, file_id)
