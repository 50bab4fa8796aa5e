SELECT *,
       nullif(r.customer.descriptiveName, '') AS client_name, nullif(r.customer.id, '') AS client_id,
       nullif(r.campaign.name, '') AS campaign_name, nullif(r.campaign.id, '') AS campaign_id,
       nullif(r.adGroup.name, '') AS ad_group_name, nullif(r.adGroup.id, '') AS ad_group_id,
       {{whole_number: r.metrics.impressions}} AS impressions,
       nullif(r.adGroup.resourceName, '') AS adGroup__resourceName,
       nullif(r.campaign.resourceName, '') AS campaign__resourceName,
       nullif(r.customer.resourceName, '') AS customer__resourceName
FROM {{page_records}}
WHERE account_id IN (SELECT account_id FROM {{ads_active_accounts}})
