nullif(regexp_replace(regexp_replace(
    regexp_extract(regexp_replace(lower({{text}}), '[\t-\r\x85\pZ]', ' ', 'g'),
        '(?:^|[^\pL\pN_])(\p{Nd}{1,2}(?::\p{Nd}{2})? *(?:- *\p{Nd}{1,2}(?::\p{Nd}{2})? *)?[ap]m)'
        || '(?:$|[^\pL\pN_])', 1),
    ' +', ' ', 'g'), ' ?([ap]m)$', ' \1'), '')
