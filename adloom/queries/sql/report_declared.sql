WITH log AS {{recent_events}},
reports AS (
    SELECT 'network_daily' AS title, date::VARCHAR AS group_1, network AS group_2,
           (count(*) FILTER (event_type = 'impression'))::DOUBLE AS impressions,
           (count(*) FILTER (event_type = 'click'))::DOUBLE AS clicks, coalesce(sum(cost_micros), 0) / 1e6 AS spend
    FROM log GROUP BY 2, 3
    UNION ALL BY NAME
    SELECT 'mobile_geo' AS title, country AS group_1, region_name AS group_2,
           (count(*) FILTER (event_type = 'impression'))::DOUBLE AS impressions,
           (count(DISTINCT user_id) FILTER (event_type = 'impression'))::DOUBLE AS reach
    FROM log WHERE date >= DATE '2024-03-27' AND device_platform IN ('mobile_app', 'mobile_web') AND network = 'social'
    GROUP BY 2, 3
    UNION ALL BY NAME
    SELECT 'account_results' AS title, account_id::VARCHAR AS group_1, coalesce(sum(cost_micros), 0) / 1e6 AS spend,
           (count(*) FILTER (event_type = 'conversion'))::DOUBLE AS conversions
    FROM log WHERE date >= DATE '2024-03-11' GROUP BY 2
)
SELECT * FROM reports UNPIVOT (value FOR metric IN (impressions, clicks, spend, reach, conversions))
