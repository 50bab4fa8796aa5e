SELECT target, date, count(*) AS row_count, count(DISTINCT client_id) AS clients, sum(impressions)::BIGINT AS impressions
FROM {{unloaded_rows}} GROUP BY ALL
