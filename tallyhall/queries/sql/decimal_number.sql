CASE WHEN regexp_full_match({{text}}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
     THEN try_cast({{text}} AS DOUBLE) END
