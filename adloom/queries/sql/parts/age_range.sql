CASE $1 WHEN '503001' THEN '18-24' WHEN '503002' THEN '25-34' WHEN '503003' THEN '35-44' WHEN '503004' THEN '45-54'
        WHEN '503005' THEN '55-64' WHEN '503006' THEN '65 or more' WHEN '503999' THEN 'Undetermined' ELSE $1 END
