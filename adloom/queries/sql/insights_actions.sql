SELECT line_id, action_no, a.action_type AS action_type, a.value AS value, a.PC AS pc, a.PV AS pv
FROM (SELECT line_id, (generate_subscripts(actions, 1) - 1)::INT AS action_no, unnest(actions) AS a FROM {{insight_records}})
