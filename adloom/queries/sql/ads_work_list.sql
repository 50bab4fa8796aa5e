SELECT *, item_no // 15 AS batch_no
FROM (SELECT account_id, r.name AS report, client_id, client_name,
             DATE '2024-04-10' - r.days AS date_from, DATE '2024-04-09' AS date_to,
             row_number() OVER (ORDER BY account_id, r.place) - 1 AS item_no
      FROM (SELECT *, unnest([{'place': 1, 'name': 'main_metric_daily', 'days': 90},
                              {'place': 2, 'name': 'demographic_gender', 'days': 60},
                              {'place': 3, 'name': 'demographic_age', 'days': 60}]) AS r
            FROM {{ads_active_accounts}}))
