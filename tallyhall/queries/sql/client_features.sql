SELECT client_id, median(amount) AS monthly_payment,
       {{first_known detail=class_day}} AS class_day,
       {{first_known detail=class_time}} AS class_time,
       {{first_known detail=class_type}} AS class_type
FROM {{transactions}} WHERE client_id IS NOT NULL GROUP BY client_id
