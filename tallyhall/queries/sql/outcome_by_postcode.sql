SELECT postcode, count(*) FILTER (WHERE outcome = 'Active') AS active,
       count(*) FILTER (WHERE outcome = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE outcome = 'Refunded') AS refunded
FROM {{client_summary}} GROUP BY postcode
