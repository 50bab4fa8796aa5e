SELECT breakdown, grain, record_key, segments, split_impressions, whole_impressions,
       split_impressions / nullif(whole_impressions, 0) AS ratio,
       CASE WHEN whole_impressions IS NULL THEN 'no_total'
            WHEN split_impressions = whole_impressions THEN 'match'
            WHEN 20 * abs(split_impressions::HUGEINT - whole_impressions) <= abs(whole_impressions) THEN 'close'
            ELSE 'mismatch' END AS status
FROM (SELECT breakdown, grain, record_key, count(*) AS segments, sum(impressions)::BIGINT AS split_impressions
      FROM {{insights_breakdown_job}} GROUP BY ALL)
LEFT JOIN (SELECT grain, record_key, sum(impressions)::BIGINT AS whole_impressions FROM {{current_pull}} GROUP BY ALL)
USING (grain, record_key)
