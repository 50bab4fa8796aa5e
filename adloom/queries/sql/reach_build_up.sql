WITH seen AS (SELECT * FROM {{events}} WHERE event_type = 'impression' AND user_id IS NOT NULL AND campaign_id IS NOT NULL)
SELECT d.campaign_id, d.date, count(DISTINCT user_id) FILTER (s.date = d.date) AS daily_reach,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (s.date < d.date) AS new_reach,
       count(DISTINCT user_id) AS total_reach, count(*) / count(DISTINCT user_id) AS total_frequency
FROM (SELECT DISTINCT campaign_id, date FROM seen) d JOIN seen s ON s.campaign_id = d.campaign_id AND s.date <= d.date
GROUP BY 1, 2
