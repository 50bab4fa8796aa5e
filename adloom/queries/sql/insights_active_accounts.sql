SELECT account_id, 'act_' || account_id AS request_id, descriptive_name
FROM ad_accounts WHERE account_id IN (SELECT account_id FROM {{current_pull}} WHERE target = 'adset_daily')
