nullif(nullif({{stripped text=customer_name}}, ''), 'nan')
