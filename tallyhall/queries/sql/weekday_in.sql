CASE lower(regexp_extract({{text}},
        '(?i)(?:^|[^\pL\pN_])(monday|tuesday|wednesday|thursday|friday|saturday|sunday'
        || '|mon|tue|tues|wed|thu|thur|thurs|fri|sat|sun)(?:$|[^\pL\pN_])', 1))[1:3]
    WHEN 'mon' THEN 'Monday' WHEN 'tue' THEN 'Tuesday' WHEN 'wed' THEN 'Wednesday'
    WHEN 'thu' THEN 'Thursday' WHEN 'fri' THEN 'Friday' WHEN 'sat' THEN 'Saturday'
    WHEN 'sun' THEN 'Sunday'
END
