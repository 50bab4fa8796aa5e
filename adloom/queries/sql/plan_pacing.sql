WITH planned AS (
    SELECT campaign_id, min(start_date) AS start_date, max(end_date) AS end_date, coalesce(sum(budget), 0) AS budget,
           coalesce(sum(budget / (end_date - start_date + 1)
               * greatest(least(end_date, DATE '2024-04-09') - greatest(start_date, DATE '2024-01-11') + 1, 0)), 0) AS due
    FROM (SELECT DISTINCT * FROM media_plan)
    WHERE vendor IN ('social', 'social_reseller') AND campaign_id IS NOT NULL AND start_date <= end_date
    GROUP BY 1
),
spent AS (
    SELECT campaign_id, sum(spend) AS spent FROM {{current_pull}}
    WHERE target = 'campaign_daily' AND date_start BETWEEN DATE '2024-01-11' AND DATE '2024-04-09' GROUP BY 1
)
SELECT planned.*, coalesce(spent, 0) AS spend, coalesce(spent, 0) / nullif(due, 0) AS pace
FROM planned LEFT JOIN spent USING (campaign_id)
