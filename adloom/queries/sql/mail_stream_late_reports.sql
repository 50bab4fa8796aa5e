SELECT received_on, route, count(*) FILTER (file_date = received_on AND file_hour <= 17) AS on_time,
       count(*) FILTER (file_date = received_on AND file_hour > 17) AS after_hours,
       count(*) FILTER (file_date <> received_on) AS other_day
FROM {{received_messages}} WHERE route IS NOT NULL GROUP BY ALL
