-- DuckDB also lists legacy ids such as 'PST'; of the three-letter ones only these are IANA names.
WITH zones AS (
    SELECT name FROM pg_timezone_names()
    WHERE name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET')
       OR length(name) <> 3 AND name NOT LIKE 'SystemV/%'
)
SELECT account_id, hour(local_time)::INT AS local_hour, zone_used,
       count(*) FILTER (event_type = 'impression') AS impressions, count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'conversion') AS conversions, coalesce(sum(cost_micros), 0) / 1e6 AS spend
FROM (SELECT e.*, coalesce(z.name, 'UTC') AS zone_used, timezone(zone_used, timezone('UTC', event_time)) AS local_time
      FROM {{events}} e LEFT JOIN ad_accounts a USING (account_id) LEFT JOIN zones z ON z.name = a.time_zone)
WHERE local_time::DATE BETWEEN DATE '2024-01-11' AND DATE '2024-04-09'
GROUP BY 1, 2, 3
