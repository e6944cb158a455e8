list_intersect(
    [regexp_extract(replace(upper(zip), ' ', ''), '^[A-Z]{1,2}[0-9]{1,2}[A-Z]?')],
    {{service_area}})[1]
