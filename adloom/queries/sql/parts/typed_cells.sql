SELECT *, if(kind = 'INTEGER', {{whole_number: cell}}, NULL) AS long_value,
       if(kind = 'FLOAT', {{decimal: cell}}, NULL) AS double_value, if(kind = 'DATE', {{date: cell}}, NULL) AS date_value,
       if(kind = 'DATETIME', {{time: cell}}, NULL) AS time_value,
       if(kind IN ('INTEGER', 'FLOAT', 'DATE', 'DATETIME'), NULL, cell) AS text_value,
       cell IS NOT NULL AND concat(long_value, double_value, date_value, time_value, text_value) = '' AS malformed
FROM (SELECT *, names[col_no] AS column_name, types[col_no] AS kind, cells[col_no] AS cell
      FROM (SELECT *, generate_subscripts(names, 1)::INT AS col_no FROM $1 JOIN {{typed_targets}} USING (target)))
