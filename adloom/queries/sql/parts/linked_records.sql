SELECT route, target, file_id, row_no, cells
FROM report_registry JOIN report_files USING (report_id) JOIN {{link_report_rows}} USING (file_id)
WHERE route IN ('link', 'link_append')
