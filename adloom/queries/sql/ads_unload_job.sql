SELECT target, client_id, count(*) AS row_count, sum(impressions)::BIGINT AS impressions,
       min(date) AS first_date, max(date) AS last_date
FROM {{unloaded_rows}} GROUP BY ALL
