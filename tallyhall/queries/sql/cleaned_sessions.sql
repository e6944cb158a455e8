SELECT * REPLACE (
           {{export_time text=created}} AS created,
           {{cleaned_email}} AS email,
           {{cleaned_name}} AS customer_name),
       coalesce({{cleaned_email}}, {{cleaned_name}}) AS client_id
FROM {{checkout_sessions}}
