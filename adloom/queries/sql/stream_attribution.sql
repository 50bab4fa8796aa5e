WITH log AS (SELECT * FROM {{events}} WHERE received_at <= event_time + INTERVAL 24 HOUR)
SELECT account_id, date, attribution, campaign_id, count(*) AS conversions, coalesce(sum(action_value), 0) AS conversions_value
FROM {{last_touches: log}} GROUP BY ALL
