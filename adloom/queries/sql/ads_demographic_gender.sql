SELECT client_name, client_id, campaign_name, campaign_id, ad_group_name, ad_group_id, date,
       nullif(r.genderView.resourceName, '') AS genderView__resourceName, impressions,
       adGroup__resourceName, campaign__resourceName, customer__resourceName,
       {{gender: nullif(string_split(r.genderView.resourceName, '~')[-1], '')}} AS gender
FROM {{active_records}}
WHERE report = 'demographic_gender' AND date BETWEEN DATE '2024-02-10' AND DATE '2024-04-09'
