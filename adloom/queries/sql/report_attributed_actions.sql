WITH log AS {{events}}
SELECT account_id, campaign_id, ad_group_id, date, action_type, count(*) AS actions,
       count(*) FILTER (attribution = '1d_click') AS post_click, count(*) FILTER (attribution = '1d_view') AS post_view,
       coalesce(sum(action_value), 0) AS action_value
FROM {{last_touches: log}}
WHERE touch_id IS NOT NULL AND date BETWEEN DATE '2024-01-11' AND DATE '2024-04-09'
GROUP BY ALL
