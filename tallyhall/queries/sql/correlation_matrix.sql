SELECT feature_a, feature_b, correlation FROM {{correlations_of source=customer_rollup}}
