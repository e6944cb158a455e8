SELECT * EXCLUDE (pair_count) FROM {{correlations_of source=customer_rollup}}
WHERE position_a > position_b
