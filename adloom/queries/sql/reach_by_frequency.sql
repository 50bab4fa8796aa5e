WITH log AS (SELECT * FROM {{events}} WHERE user_id IS NOT NULL AND campaign_id IS NOT NULL),
people AS (
    SELECT *, EXISTS (SELECT * FROM log c WHERE c.event_type = 'conversion' AND c.campaign_id = p.campaign_id
                      AND c.user_id = p.user_id AND c.event_time > p.first_seen) AS converted
    FROM (SELECT campaign_id, user_id, count(*) AS seen, min(event_time) AS first_seen
          FROM log WHERE event_type = 'impression' GROUP BY ALL) p
)
SELECT campaign_id, frequency, reach, impressions,
       (SELECT count(*) FROM people p WHERE p.campaign_id = g.campaign_id AND p.seen >= g.frequency) AS reach_at_least, converters
FROM (SELECT campaign_id, least(seen, 10)::INT AS frequency, count(*) AS reach, sum(seen)::BIGINT AS impressions,
             count(*) FILTER (converted) AS converters
      FROM people GROUP BY 1, 2) g
