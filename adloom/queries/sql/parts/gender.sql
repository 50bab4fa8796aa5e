CASE $1 WHEN '10' THEN 'Male' WHEN '11' THEN 'Female' WHEN '20' THEN 'Undetermined' ELSE $1 END
