SELECT page_id, page_no, account_id, report, record_no, r, {{date: r.segments.date}} AS date
FROM (SELECT *, generate_subscripts(results, 1) - 1 AS record_no, unnest(results) AS r
      FROM (SELECT DISTINCT ON (page_id) * FROM ads_pages))
