nullif(nullif(lower({{stripped text=email}}), ''), 'nan')
