SELECT page_id, record_no::INT AS record_no, report,
       coalesce(r.customer.resourceName, '') AS customer__resourceName,
       coalesce(r.customer.id, '') AS customer__id,
       coalesce(r.customer.descriptiveName, '') AS customer__descriptiveName,
       coalesce(r.customer.currencyCode, '') AS customer__currencyCode,
       coalesce(r.campaign.resourceName, '') AS campaign__resourceName,
       coalesce(r.campaign.id, '') AS campaign__id,
       coalesce(r.campaign.name, '') AS campaign__name,
       coalesce(r.adGroup.resourceName, '') AS adGroup__resourceName,
       coalesce(r.adGroup.id, '') AS adGroup__id,
       coalesce(r.adGroup.name, '') AS adGroup__name,
       coalesce(r.adGroup.status, '') AS adGroup__status,
       coalesce(r.segments.date, '') AS segments__date,
       coalesce(r.metrics.impressions, '') AS metrics__impressions,
       coalesce(r.metrics.clicks, '') AS metrics__clicks,
       r.metrics.averageCpm AS metrics__averageCpm,
       coalesce(r.metrics.activeViewImpressions, '') AS metrics__activeViewImpressions,
       coalesce(r.metrics.videoViews, '') AS metrics__videoViews,
       r.metrics.videoQuartileP25Rate AS metrics__videoQuartileP25Rate,
       r.metrics.videoQuartileP50Rate AS metrics__videoQuartileP50Rate,
       r.metrics.videoQuartileP75Rate AS metrics__videoQuartileP75Rate,
       r.metrics.videoQuartileP100Rate AS metrics__videoQuartileP100Rate,
       r.metrics.conversions AS metrics__conversions,
       r.metrics.conversionsValue AS metrics__conversionsValue,
       r.metrics.activeViewViewability AS metrics__activeViewViewability,
       r.metrics.contentRankLostImpressionShare AS metrics__contentRankLostImpressionShare,
       r.metrics.searchRankLostImpressionShare AS metrics__searchRankLostImpressionShare,
       coalesce(r.metrics.costMicros, '') AS metrics__costMicros,
       coalesce(r.metrics.interactions, '') AS metrics__interactions,
       coalesce(r.metrics.engagements, '') AS metrics__engagements,
       r.metrics.allConversions AS metrics__allConversions,
       coalesce(r.metrics.viewThroughConversions, '') AS metrics__viewThroughConversions,
       r.metrics.crossDeviceConversions AS metrics__crossDeviceConversions,
       coalesce(r.genderView.resourceName, '') AS genderView__resourceName,
       coalesce(r.ageRangeView.resourceName, '') AS ageRangeView__resourceName,
       coalesce(r.keywordView.resourceName, '') AS keywordView__resourceName,
       coalesce(r.adGroupCriterion.displayName, '') AS adGroupCriterion__displayName,
       r.adGroupCriterion.negative AS adGroupCriterion__negative
FROM {{page_records}}
