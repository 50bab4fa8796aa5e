WITH audiences AS (SELECT account_id, network, list(DISTINCT user_id) AS users FROM {{known_impressions}} GROUP BY ALL)
SELECT a.account_id, a.network AS network_a, b.network AS network_b,
       list_unique(a.users || b.users) AS reach_either, len(list_intersect(a.users, b.users)) AS reach_both
FROM audiences a JOIN audiences b ON a.account_id = b.account_id AND a.network < b.network
