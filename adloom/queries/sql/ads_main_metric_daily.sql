SELECT client_name, client_id, campaign_name, campaign_id, nullif(r.customer.currencyCode, '') AS campaign_currency,
       ad_group_name, ad_group_id, date, impressions, {{whole_number: r.metrics.clicks}} AS clicks,
       r.metrics.averageCpm AS average_cpm,
       {{whole_number: r.metrics.activeViewImpressions}} AS active_view_impressions,
       {{whole_number: r.metrics.videoViews}} AS video_views,
       r.metrics.videoQuartileP25Rate AS video_quartile_25_rate,
       r.metrics.videoQuartileP50Rate AS video_quartile_50_rate,
       r.metrics.videoQuartileP75Rate AS video_quartile_75_rate,
       r.metrics.videoQuartileP100Rate AS video_quartile_100_rate,
       r.metrics.conversions AS conversions, r.metrics.conversionsValue AS conversions_value,
       r.metrics.activeViewViewability AS active_view_viewability,
       r.metrics.contentRankLostImpressionShare AS content_rank_lost_impression_share,
       r.metrics.searchRankLostImpressionShare AS search_rank_lost_impression_share,
       adGroup__resourceName, campaign__resourceName, customer__resourceName,
       nullif(r.adGroup.status, '') AS ad_group_status
FROM {{active_records}}
WHERE report = 'main_metric_daily' AND date BETWEEN DATE '2024-01-11' AND DATE '2024-04-09'
