SELECT file_id, (generate_subscripts(records, 1) - 1)::INT AS row_no, unnest(records) AS cells
FROM (SELECT file_id, {{csv_records: regexp_split_to_array(text, '\n,.+\n\n.+')[1]}} AS records
      FROM {{files}} WHERE layout = 'dv' AND NOT no_data)
