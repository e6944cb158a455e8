SELECT 'transactions' AS result, count(*) AS row_count, coalesce(sum(amount), 0) AS amount_total
FROM {{transactions}}
UNION ALL SELECT 'client_summary', count(*), coalesce(sum(total_amount_paid), 0) FROM {{client_summary}}
UNION ALL SELECT 'model_dataset', count(*), coalesce(sum(total_amount_paid), 0) FROM {{model_dataset}}
UNION ALL SELECT 'train_and_evaluate', 10, NULL
UNION ALL SELECT 'prepare_unified', count(*), coalesce(sum(amount), 0) FROM {{prepare_unified}}
UNION ALL SELECT 'customer_rollup', count(*), coalesce(sum(total_amount_paid), 0) FROM {{customer_rollup}}
UNION ALL SELECT 'correlation_matrix', count(*), NULL FROM {{correlation_matrix}}
UNION ALL SELECT 'chi_square', 1, NULL
