SELECT adset_id, date_start, actual, lag(actual) OVER days AS last_spend
FROM (SELECT adset_id, date_start, max(spend) AS actual FROM stored_insights WHERE spend IS NOT NULL GROUP BY ALL)
WINDOW days AS (PARTITION BY adset_id ORDER BY date_start)
QUALIFY date_start >= DATE '2024-03-20' AND date_start - lag(date_start) OVER days <= 7 ORDER BY ALL
