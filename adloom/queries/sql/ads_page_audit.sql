SELECT account_id, report, sum(copies)::BIGINT AS deliveries, count(*) AS pages,
       coalesce(sum(len(results)), 0)::BIGINT AS records, max(page_no) AS last_page,
       count(*) FILTER (broken) AS broken_links,
       NOT bool_or(broken) AND bool_or(page_no = 1) AND bool_or(next_page_token = '') AS complete
FROM (SELECT DISTINCT ON (page_id) *, count(*) OVER (PARTITION BY page_id) AS copies,
             next_page_token <> '' AND NOT EXISTS (
                 SELECT * FROM ads_pages n
                 WHERE n.account_id = p.account_id AND n.report = p.report AND n.page_token = p.next_page_token) AS broken
      FROM ads_pages p)
GROUP BY account_id, report
