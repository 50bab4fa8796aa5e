SELECT d.account_id, d.date,
       count(DISTINCT user_id) FILTER (d.date - s.date < 1) AS reach_1d,
       count(DISTINCT user_id) FILTER (d.date - s.date < 14) AS reach_14d,
       count(DISTINCT user_id) FILTER (d.date - s.date < 90) AS reach_90d
FROM (SELECT DISTINCT account_id, date FROM {{known_impressions}}) d
JOIN {{known_impressions}} s ON s.account_id = d.account_id AND s.date <= d.date
GROUP BY 1, 2
