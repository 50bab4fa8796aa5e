WITH fields AS (
    SELECT unnest([
        ('customer.id', 'customer__id', 'any', r.customer.id, page_id),
        ('customer.descriptive_name', 'customer__descriptiveName', 'any', r.customer.descriptiveName, page_id),
        ('customer.currency_code', 'customer__currencyCode', 'any', r.customer.currencyCode, page_id),
        ('campaign.id', 'campaign__id', 'any', r.campaign.id, page_id),
        ('campaign.name', 'campaign__name', 'any', r.campaign.name, page_id),
        ('ad_group.id', 'adGroup__id', 'any', r.adGroup.id, page_id),
        ('ad_group.name', 'adGroup__name', 'any', r.adGroup.name, page_id),
        ('ad_group.status', 'adGroup__status', 'any', r.adGroup.status, page_id),
        ('segments.date', 'segments__date', 'date', r.segments.date, page_id),
        ('metrics.impressions', 'metrics__impressions', 'whole', r.metrics.impressions, page_id),
        ('metrics.clicks', 'metrics__clicks', 'whole', r.metrics.clicks, page_id),
        ('metrics.active_view_impressions', 'metrics__activeViewImpressions', 'whole',
         r.metrics.activeViewImpressions, page_id),
        ('metrics.video_views', 'metrics__videoViews', 'whole', r.metrics.videoViews, page_id),
        ('metrics.average_cpm', 'metrics__averageCpm', 'any', r.metrics.averageCpm::VARCHAR, page_id),
        ('metrics.video_quartile_p25_rate', 'metrics__videoQuartileP25Rate', 'any',
         r.metrics.videoQuartileP25Rate::VARCHAR, page_id),
        ('metrics.video_quartile_p50_rate', 'metrics__videoQuartileP50Rate', 'any',
         r.metrics.videoQuartileP50Rate::VARCHAR, page_id),
        ('metrics.video_quartile_p75_rate', 'metrics__videoQuartileP75Rate', 'any',
         r.metrics.videoQuartileP75Rate::VARCHAR, page_id),
        ('metrics.video_quartile_p100_rate', 'metrics__videoQuartileP100Rate', 'any',
         r.metrics.videoQuartileP100Rate::VARCHAR, page_id),
        ('metrics.conversions', 'metrics__conversions', 'any', r.metrics.conversions::VARCHAR, page_id),
        ('metrics.conversions_value', 'metrics__conversionsValue', 'any',
         r.metrics.conversionsValue::VARCHAR, page_id),
        ('metrics.active_view_viewability', 'metrics__activeViewViewability', 'any',
         r.metrics.activeViewViewability::VARCHAR, page_id),
        ('metrics.content_rank_lost_impression_share', 'metrics__contentRankLostImpressionShare', 'any',
         r.metrics.contentRankLostImpressionShare::VARCHAR, page_id),
        ('metrics.search_rank_lost_impression_share', 'metrics__searchRankLostImpressionShare', 'any',
         r.metrics.searchRankLostImpressionShare::VARCHAR, page_id)
    ], recursive := true)
    FROM (SELECT 1) LEFT JOIN (SELECT * FROM {{page_records}} WHERE report = 'main_metric_daily') ON true
)
SELECT field, flat_name, count(page) AS records, count(page) FILTER (coalesce(text, '') = '') AS missing,
       count(*) FILTER (text <> '' AND CASE kind WHEN 'date' THEN {{date: text}} IS NULL
                                                 WHEN 'whole' THEN {{whole_number: text}} IS NULL END) AS malformed
FROM fields AS f(field, flat_name, kind, text, page)
GROUP BY ALL
