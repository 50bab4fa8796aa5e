WITH ranges(date_range, date_from, date_to) AS (
    VALUES ('previous_day', DATE '2024-04-09', DATE '2024-04-09'), ('previous_week', '2024-04-01', '2024-04-07'),
           ('month_to_date', '2024-04-01', '2024-04-09'), ('previous_month', '2024-03-01', '2024-03-31'),
           ('previous_quarter', '2024-01-01', '2024-03-31'), ('year_to_date', '2024-01-01', '2024-04-09'),
           ('custom', '2024-02-15', '2024-03-15')
)
SELECT date_range, account_id, network, date_from, date_to,
       count(*) FILTER (event_type = 'impression') AS impressions, count(*) FILTER (event_type = 'click') AS clicks,
       count(DISTINCT user_id) FILTER (event_type = 'impression') AS reach, coalesce(sum(cost_micros), 0) / 1e6 AS spend
FROM {{events}}
-- The reporting zone went from two to three hours ahead of UTC at this time.
JOIN ranges ON (event_time + to_hours(if(event_time < '2024-03-31 01:00:00', 2, 3)))::DATE BETWEEN date_from AND date_to
GROUP BY ALL
