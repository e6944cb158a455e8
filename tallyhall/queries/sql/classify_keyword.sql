SELECT row_ord, {{class_type_in text=checkout_line_item}} AS class_type FROM payments
