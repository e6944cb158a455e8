list_intersect(
    [regexp_replace(regexp_replace(regexp_replace(upper(zip), '[^A-Z0-9]', '', 'g'),
                                   '^(..+)[0-9][A-Z][A-Z]$', '\1'), '^CRO$', 'CR0')],
    list_append({{service_area}}, 'CR0'))[1]
