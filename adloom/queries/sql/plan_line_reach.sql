WITH lines AS (
    SELECT DISTINCT campaign_name, account_id, campaign_cm, unnest(string_split(campaign_ids, ','))::BIGINT AS campaign_id
    FROM {{campaign_plan_ids}}
)
SELECT campaign_name, account_id, campaign_cm, grain, if(grain = 'daily', event_time::DATE, NULL) AS date,
       count(*) FILTER (event_type = 'impression') AS impressions,
       count(DISTINCT user_id) FILTER (event_type = 'impression') AS reach, impressions / nullif(reach, 0) AS frequency,
       count(*) FILTER (event_type = 'click') AS clicks, count(DISTINCT user_id) FILTER (event_type = 'click') AS unique_clicks,
       coalesce(sum(cost_micros), 0) / 1e6 AS spend
FROM (SELECT *, unnest(['daily', 'total']) AS grain FROM lines) JOIN {{events}} USING (account_id, campaign_id)
WHERE event_time::DATE BETWEEN '2024-01-11' AND '2024-04-09'
GROUP BY 1, 2, 3, 4, 5
