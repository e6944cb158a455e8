SELECT row_ord, payment_id, link_id, link_name FROM payments LEFT JOIN payment_links USING (link_id)
