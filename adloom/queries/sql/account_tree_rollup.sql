WITH RECURSIVE above(account_id, currency_code, manager_id) AS (
    SELECT account_id, currency_code, manager_id
    FROM ad_accounts WHERE account_id IN (SELECT account_id FROM {{ads_active_accounts}})
    UNION
    SELECT c.account_id, c.currency_code, a.manager_id FROM above c JOIN ad_accounts a ON a.account_id = c.manager_id
)
SELECT manager_id, currency_code, count(DISTINCT account_id) AS accounts,
       count(*) FILTER (event_type = 'impression') AS impressions, count(*) FILTER (event_type = 'click') AS clicks,
       coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros
FROM above LEFT JOIN {{events}} USING (account_id)
WHERE manager_id IN (SELECT account_id FROM ad_accounts WHERE manager)
GROUP BY ALL
