CASE WHEN regexp_matches({{text}}, '^0000|/0000') THEN NULL
     WHEN regexp_full_match({{text}}, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d')
     THEN try_strptime({{text}}, '%d/%m/%Y %H:%M')
     WHEN regexp_full_match({{text}}, '\d{4}-\d\d-\d\d') THEN try_cast({{text}} AS TIMESTAMP)
     WHEN regexp_full_match({{text}}, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?'
                                      || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
     THEN try_cast({{text}}[1:10] AS DATE) + try_cast(regexp_extract({{text}}[12:], '^[\d:.]+') AS TIME)
          - to_minutes(coalesce(
                CASE {{text}}[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 END
                * (60 * try_cast({{text}}[-5:-4] AS INT) + try_cast({{text}}[-2:] AS INT)), 0))
END
