WITH records AS {{linked_records}}
SELECT * FROM {{typed_cells: records}} WHERE row_no > 0
