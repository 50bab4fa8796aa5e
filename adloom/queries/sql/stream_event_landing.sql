SELECT date, event_type, count(*) FILTER (received_at <= event_time + INTERVAL 24 HOUR) AS on_time,
       count(*) FILTER (received_at > event_time + INTERVAL 24 HOUR) AS late
FROM {{events}} GROUP BY ALL
