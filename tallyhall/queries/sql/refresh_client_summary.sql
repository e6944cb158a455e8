SELECT * FROM {{client_summary payments=merged_payments}}
