CASE regexp_matches({{text}}, '(?i)(^|[^\pL\pN_])asc($|[^\pL\pN_])')
    WHEN true THEN 'ASC' WHEN false THEN 'ACD'
END
