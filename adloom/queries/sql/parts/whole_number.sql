CASE WHEN regexp_full_match($1, '-?[0-9]{1,18}(\.0+)?') THEN TRY_CAST(split_part($1, '.', 1) AS BIGINT) END
