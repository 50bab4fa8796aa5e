WITH sections AS (
    SELECT *, lines[marker + 1:if(total > marker, total - 1, len(lines))] AS section
    FROM (SELECT *, list_min([place FOR line, place IN lines IF contains(line, 'Report Fields')]) AS marker,
                 list_max([place FOR line, place IN lines IF contains(line, 'Grand Total:')]) AS total
          FROM (SELECT *, string_split(rtrim(text, chr(10)), chr(10)) AS lines FROM {{files}} WHERE layout = 'cm'))
)
SELECT file_id,
       CASE WHEN no_data THEN 'no_data' WHEN coalesce(len(section), 0) = 0 THEN 'no_section'
            WHEN total > marker THEN 'ok' ELSE 'no_total' END AS status,
       if(status IN ('ok', 'no_total'), array_to_string([coalesce(column_list, section[1])] || section[2:], chr(10)), NULL)
           AS csv_text
FROM sections
LEFT JOIN (SELECT * FROM report_registry WHERE route = 'download') USING (report_id)
LEFT JOIN target_tables USING (target)
