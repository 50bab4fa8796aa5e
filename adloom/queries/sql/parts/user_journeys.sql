SELECT account_id, list((event_type, network) ORDER BY event_time, event_id) AS steps
FROM {{events}} WHERE user_id IS NOT NULL GROUP BY account_id, user_id
