SELECT level AS postcode, label AS missed_payment, observed, expected
FROM {{expected_counts}} WHERE attribute = 'postcode'
