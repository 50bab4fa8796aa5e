WITH days AS (
    SELECT campaign_id, date, coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks
    FROM {{ads_main_metric_daily}} WHERE campaign_id IS NOT NULL GROUP BY ALL
)
SELECT *, clicks_7d / nullif(impressions_7d, 0) AS ctr_7d, impressions_7d / nullif(impressions_prior_7d, 0) AS week_ratio
FROM (SELECT d.*, (sum(e.impressions) FILTER (d.date - e.date < 7))::BIGINT AS impressions_7d,
             (sum(e.clicks) FILTER (d.date - e.date < 7))::BIGINT AS clicks_7d,
             coalesce(sum(e.impressions) FILTER (d.date - e.date >= 7), 0)::BIGINT AS impressions_prior_7d
      FROM days d JOIN days e ON d.campaign_id = e.campaign_id AND d.date - e.date BETWEEN 0 AND 13
      GROUP BY ALL)
