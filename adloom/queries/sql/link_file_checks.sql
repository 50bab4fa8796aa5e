SELECT report_id, route, target, file_id, data_rows, outcome FROM {{linked_outcomes}} WHERE is_latest IS NOT FALSE
