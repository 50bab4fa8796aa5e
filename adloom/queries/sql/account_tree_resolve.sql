WITH RECURSIVE below(account_id, state, top_id, depth) AS (
    SELECT account_id, if(manager_id IS NULL, 'rooted', 'orphan'), account_id, 0
    FROM ad_accounts
    WHERE manager_id IS NULL OR manager_id NOT IN (SELECT account_id FROM ad_accounts)
    UNION ALL
    SELECT a.account_id, b.state, b.top_id, b.depth + 1 FROM ad_accounts a JOIN below b ON a.manager_id = b.account_id
)
SELECT account_id, coalesce(state, 'cycle') AS state, top_id, depth FROM ad_accounts LEFT JOIN below USING (account_id)
