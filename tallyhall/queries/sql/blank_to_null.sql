SELECT row_ord,
       {{present_text text=customer_id}} AS customer_id,
       {{present_text text=checkout_line_item}} AS checkout_line_item
FROM payments
