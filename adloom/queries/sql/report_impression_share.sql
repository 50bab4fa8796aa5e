SELECT account_id, ad_group_id, date,
       count(*) FILTER (network = 'search') AS search_eligible, count(*) FILTER (network = 'content') AS content_eligible,
       avg((event_type = 'rank_lost')::INT) FILTER (network = 'search') AS search_rank_lost_impression_share,
       avg((event_type = 'rank_lost')::INT) FILTER (network = 'content') AS content_rank_lost_impression_share
FROM {{recent_events}}
WHERE event_type IN ('impression', 'rank_lost') AND network IN ('search', 'content') AND ad_group_id IS NOT NULL
GROUP BY ALL
