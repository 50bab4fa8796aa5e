SELECT account_id, coalesce(substr(client_customer, 11), '') AS client_id, descriptive_name AS client_name,
       currency_code, status
FROM ad_accounts
WHERE NOT manager AND status NOT IN ('CANCELED', 'CLOSED', 'SUSPENDED')
