SELECT row_ord, client_id, {{present_text text=zip}} AS zip FROM {{enriched_payments}}
