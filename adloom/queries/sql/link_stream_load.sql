SELECT report_id, target, file_id, count(DISTINCT row_no) AS row_count, count(*) - count(cell) AS null_cells
FROM {{linked_cells}}
JOIN (SELECT report_id, route, file_id FROM {{linked_outcomes}} WHERE route = 'link_append' AND outcome = 'ok'
      QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY fetched_at DESC, file_id DESC) = 1) USING (route, file_id)
GROUP BY 1, 2, 3
