SELECT * REPLACE (
           {{export_time text=created}} AS created,
           {{export_time text=refunded_at}} AS refunded_at,
           {{present_number number=amount}} AS amount,
           {{present_number number=amount_refunded}} AS amount_refunded,
           {{cleaned_email}} AS email,
           {{cleaned_name}} AS customer_name),
       coalesce({{cleaned_email}}, {{cleaned_name}}) AS client_id,
       {{district}} AS postcode,
       {{weekday_in text=line_item}} AS class_day,
       {{time_in text=line_item}} AS class_time,
       {{class_type_in text=line_item}} AS class_type
FROM {{payments}}
