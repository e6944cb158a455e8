regexp_replace({{text}}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
