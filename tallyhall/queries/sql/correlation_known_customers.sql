WITH known AS (SELECT * FROM {{customer_rollup}} WHERE customer_id IS NOT NULL)
SELECT feature_a, feature_b, pair_count, correlation FROM {{correlations_of source=known}}
