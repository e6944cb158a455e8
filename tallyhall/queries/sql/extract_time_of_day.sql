SELECT row_ord, {{time_in text=checkout_line_item}} AS class_time FROM payments
