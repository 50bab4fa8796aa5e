WITH days AS (SELECT * FROM {{current_pull}} WHERE target = 'campaign_daily')
SELECT *, campaign_spend / nullif(actions, 0) AS cost_per_action
FROM (SELECT campaign_id, a.action_type AS action_type, coalesce(sum(a.value), 0)::BIGINT AS actions,
             coalesce(sum(a.PC), 0) AS post_click, coalesce(sum(a.PV), 0) AS post_view
      FROM (SELECT campaign_id, unnest(actions) AS a FROM days) GROUP BY 1, 2)
JOIN (SELECT campaign_id, coalesce(sum(spend), 0) AS campaign_spend FROM days GROUP BY 1) USING (campaign_id)
