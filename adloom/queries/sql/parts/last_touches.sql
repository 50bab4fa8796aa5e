SELECT c.event_id AS conversion_id, c.account_id, c.date, c.action_type, c.action_value,
       CASE t.event_type WHEN 'click' THEN '1d_click' WHEN 'impression' THEN '1d_view' ELSE 'none' END AS attribution,
       t.event_id AS touch_id, t.campaign_id, t.ad_group_id
FROM $1 c
LEFT JOIN $1 t ON t.account_id = c.account_id AND t.user_id = c.user_id AND t.event_type IN ('click', 'impression')
              AND t.event_time < c.event_time AND t.event_time >= c.event_time - INTERVAL 24 HOUR
WHERE c.event_type = 'conversion'
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY t.event_type, t.event_time DESC, t.event_id DESC) = 1
