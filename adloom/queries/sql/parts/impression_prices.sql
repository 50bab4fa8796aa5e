SELECT currency_code, network, country, device_platform, list(cost_micros / 1000) AS prices
FROM {{events}} LEFT JOIN ad_accounts USING (account_id)
WHERE event_type = 'impression' AND cost_micros > 0
GROUP BY ALL
