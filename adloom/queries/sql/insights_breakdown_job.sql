SELECT * FROM (
    SELECT breakdown, grain, record_key,
           CASE breakdown WHEN 'demography' THEN j ->> 'gender' WHEN 'device' THEN j ->> 'device_platform'
                WHEN 'geo' THEN j ->> 'country' WHEN 'time' THEN j ->> 'hourly_stats_aggregated_by_advertiser_time_zone'
                WHEN 'targetlink' THEN link_url WHEN 'adtitle' THEN title WHEN 'adbody' THEN body
                WHEN 'adimage' THEN img_url END AS segment_1,
           CASE breakdown WHEN 'demography' THEN j ->> 'age' WHEN 'geo' THEN j ->> 'region'
                WHEN 'adimage' THEN img_name END AS segment_2,
           line_id, account_id, impressions, reach, clicks, coalesce(inline_link_clicks, 0) AS inline_link_clicks, spend
    FROM {{insight_records}} LEFT JOIN {{insights_creative_assets}} USING (line_id, breakdown)
    WHERE status = 'ok' AND pull_date = DATE '2024-04-10'
      AND breakdown IN ('demography', 'device', 'geo', 'time', 'targetlink', 'adtitle', 'adbody', 'adimage'))
QUALIFY line_id = max(line_id) OVER (PARTITION BY breakdown, grain, record_key, segment_1, segment_2)
