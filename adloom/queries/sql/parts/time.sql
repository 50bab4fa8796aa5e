CASE WHEN regexp_full_match($1, '(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
     THEN TRY_CAST(replace($1, '/', '-') AS TIMESTAMP) END
