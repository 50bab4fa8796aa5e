SELECT * FROM (
    SELECT account_id, r.keywordView.resourceName AS keyword_resource,
           max(nullif(r.adGroupCriterion.displayName, '')) AS display_name,
           coalesce(sum({{whole_number: r.metrics.costMicros}}), 0)::BIGINT AS cost_micros,
           coalesce(sum(impressions), 0)::BIGINT AS impressions,
           coalesce(sum({{whole_number: r.metrics.clicks}}), 0)::BIGINT AS clicks,
           coalesce(sum({{whole_number: r.metrics.videoViews}}), 0)::BIGINT AS video_views,
           coalesce(sum({{whole_number: r.metrics.interactions}}), 0)::BIGINT AS interactions,
           coalesce(sum({{whole_number: r.metrics.engagements}}), 0)::BIGINT AS engagements,
           coalesce(sum({{whole_number: r.metrics.viewThroughConversions}}), 0)::BIGINT AS view_through_conversions,
           coalesce(sum(r.metrics.conversions), 0) AS conversions,
           coalesce(sum(r.metrics.allConversions), 0) AS all_conversions,
           coalesce(sum(r.metrics.crossDeviceConversions), 0) AS cross_device_conversions
    FROM {{active_records}}
    WHERE report = 'keywords_metric' AND date BETWEEN DATE '2024-03-21' AND DATE '2024-04-09'
      AND r.keywordView.resourceName <> ''
    GROUP BY 1, 2)
WHERE cost_micros > 0
