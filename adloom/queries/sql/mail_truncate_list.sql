SELECT dataset, table_name, count(*) AS messages, count(DISTINCT report_id) AS reports,
       table_name <> if(dataset = 'cm_morning', 'dcm_geo_traffic', 'dcm_geo_traffic_dv') AS emptied
FROM (SELECT message_id, report_id, dataset, replace(r.target, '!_', '') AS table_name
      FROM {{mail_routing}} m JOIN report_registry r USING (report_id)
      WHERE (dataset = 'cm_morning' AND r.route IN ('cm', 'top')) OR (dataset = 'dv_morning' AND r.route IN ('dv', 'dv_append'))
      QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY r.route IN ('cm', 'dv')) = 1)
GROUP BY 1, 2
