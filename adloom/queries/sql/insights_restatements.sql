SELECT (pull_date - date_start)::INT AS age_days, count(*) AS pairs, count(*) FILTER (later <> impressions) AS changed,
       sum(impressions)::BIGINT AS earlier_impressions, sum(later)::BIGINT AS later_impressions,
       sum(later) / nullif(sum(impressions), 0) AS growth
FROM (SELECT *, lead(impressions) OVER (PARTITION BY record_key ORDER BY pull_date) AS later
      FROM {{insight_records}}
      WHERE status = 'ok' AND report_level = 'adset' AND grain = 'daily' AND breakdown IS NULL AND impressions IS NOT NULL)
WHERE later IS NOT NULL
GROUP BY 1
