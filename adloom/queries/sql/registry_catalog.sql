SELECT report_id, route, replace(target, '!_', '') AS table_name, {{route_priority: route}} AS priority,
       coalesce(priority > min(priority) OVER (PARTITION BY report_id), false) AS shadowed,
       lower(replace(column_list, ' ', '')) AS column_names, len(string_split(column_list, ','))::INT AS column_count
FROM report_registry LEFT JOIN target_tables USING (target)
