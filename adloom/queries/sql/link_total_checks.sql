WITH linked AS (SELECT file_id, text, coalesce(no_data OR text = '', true) AS is_empty FROM {{files}} WHERE layout = 'dv'),
sections AS (
    SELECT file_id, true AS is_total, regexp_extract(text, '\n(,.+)(?:\n\n|\n?\z)', 1) AS section FROM linked WHERE NOT is_empty
    UNION ALL
    SELECT file_id, false, regexp_split_to_array(text, '\n,.+(?:\n\n|\n?\z)')[1] FROM linked WHERE NOT is_empty
),
records AS (SELECT file_id, is_total, unnest({{csv_records: section}}[if(is_total, 1, 2):]) AS cells FROM sections),
cells AS (SELECT file_id, is_total, generate_subscripts(cells, 1)::INT AS col_no, unnest(cells) AS cell FROM records),
sums AS (
    SELECT file_id, col_no, sum(amount) FILTER (is_total) AS total, coalesce(sum(amount) FILTER (NOT is_total), 0) AS added
    FROM (SELECT *, TRY_CAST(cell AS DECIMAL(30, 6)) AS amount FROM cells WHERE {{decimal: cell}} IS NOT NULL)
    GROUP BY ALL HAVING total IS NOT NULL
)
SELECT file_id, col_no, total::DOUBLE AS stated, added::DOUBLE AS summed,
       CASE WHEN is_empty THEN 'no_data' WHEN total IS NULL THEN 'no_total' WHEN total = added THEN 'agrees' ELSE 'differs' END AS status
FROM linked LEFT JOIN sums USING (file_id)
