SELECT scope, scope_id, count(DISTINCT user_id) AS reach
FROM (SELECT user_id, unnest(['account', 'campaign', 'ad_group', 'all']) AS scope,
             unnest([account_id, campaign_id, ad_group_id, 0]) AS scope_id
      FROM {{known_impressions}})
WHERE scope_id IS NOT NULL
GROUP BY ALL
