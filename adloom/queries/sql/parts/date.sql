CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d') THEN TRY_CAST(replace($1, '/', '-') AS DATE) END
