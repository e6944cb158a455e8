SELECT row_ord, class_day, class_time, class_type FROM {{enriched_payments}}
