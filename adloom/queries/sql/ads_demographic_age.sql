SELECT client_name, client_id, campaign_name, campaign_id, ad_group_name, ad_group_id, date,
       nullif(r.ageRangeView.resourceName, '') AS ageRangeView__resourceName, impressions,
       adGroup__resourceName, campaign__resourceName, customer__resourceName,
       {{age_range: nullif(string_split(r.ageRangeView.resourceName, '~')[-1], '')}} AS age_range
FROM {{active_records}}
WHERE report = 'demographic_age' AND date BETWEEN DATE '2024-02-10' AND DATE '2024-04-09'
