SELECT client_id, postcode,
       CASE WHEN a.outcome IS NULL THEN 'added' WHEN b.outcome IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       a.outcome AS old_outcome, b.outcome AS new_outcome,
       a.missed_payment AS old_missed_payment, b.missed_payment AS new_missed_payment
FROM {{client_summary payments=starting_payments}} a
FULL JOIN {{refresh_client_summary}} b USING (client_id, postcode)
WHERE a.outcome IS DISTINCT FROM b.outcome OR a.missed_payment IS DISTINCT FROM b.missed_payment
