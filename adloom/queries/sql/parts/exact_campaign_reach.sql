SELECT campaign_id, min(date) AS first_date, max(date) AS last_date, count(DISTINCT user_id) AS reach
FROM {{known_impressions}} WHERE campaign_id IS NOT NULL GROUP BY 1
