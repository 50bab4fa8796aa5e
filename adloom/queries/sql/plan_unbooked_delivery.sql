WITH bookings AS (SELECT * FROM media_plan WHERE vendor IN ('social', 'social_reseller'))
SELECT account_id, campaign_id, count(*) AS days, min(date_start) AS first_date, max(date_start) AS last_date,
       sum(spend) AS spend, if(campaign_id IN (SELECT campaign_id FROM bookings), 'off_flight', 'unplanned') AS reason
FROM {{current_pull}} p
WHERE target = 'campaign_daily' AND spend > 0 AND date_start BETWEEN DATE '2024-01-11' AND DATE '2024-04-09'
  AND NOT EXISTS (FROM bookings b WHERE b.campaign_id = p.campaign_id AND p.date_start BETWEEN start_date AND end_date)
GROUP BY account_id, campaign_id
