CASE WHEN regexp_full_match({{text}}, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
      AND {{text}} NOT LIKE '0000%'
     THEN try_cast({{text}} AS TIMESTAMP) END
