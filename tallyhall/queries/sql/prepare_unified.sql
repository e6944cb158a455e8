WITH cleaned AS (
    SELECT row_ord, payment_id, created, refunded_at, amount, amount_refunded,
           {{present_text text=customer_id}} AS customer_id,
           {{present_text text=checkout_line_item}} AS own_text, postcode
    FROM {{enriched_payments}}),
filled AS (
    SELECT cleaned.*, coalesce(own_text, first_text) AS checkout_line_item
    FROM cleaned
    LEFT JOIN (SELECT customer_id, {{first_known detail=own_text}} AS first_text
               FROM cleaned GROUP BY customer_id) USING (customer_id))
SELECT * EXCLUDE (own_text, postcode),
       {{weekday_in text=checkout_line_item}} AS class_day,
       {{time_in text=checkout_line_item}} AS class_time,
       {{class_type_in text=checkout_line_item}} AS class_type,
       postcode AS postcode_outward
FROM filled
