WITH labelled AS (
    SELECT DISTINCT event_id, network, event_time < TIMESTAMP '2024-03-27' AS is_training,
           EXISTS (FROM ad_events c WHERE c.event_type = 'click' AND c.impression_id = i.event_id) AS clicked
    FROM ad_events i WHERE event_type = 'impression'
)
SELECT event_id, clicked, (count(*) FILTER (is_training AND clicked) OVER (PARTITION BY network) + 1)
                          / (count(*) FILTER (is_training) OVER (PARTITION BY network) + 2) AS click_probability
FROM labelled QUALIFY NOT is_training ORDER BY event_id
