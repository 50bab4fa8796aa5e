WITH listing AS (SELECT *, row_number() OVER (ORDER BY list_page, list_pos, file_id) AS place FROM report_files)
SELECT profile_id, report_name, report_id,
       (SELECT arg_min(file_id, place) FROM listing l WHERE l.profile_id = n.profile_id AND l.report_id = n.report_id) AS file_id,
       candidates
FROM (SELECT profile_id, report_name, arg_min(report_id, place) FILTER (list_page <= 4) AS report_id,
             count(DISTINCT report_id) AS candidates
      FROM listing WHERE report_name IS NOT NULL GROUP BY 1, 2) n
