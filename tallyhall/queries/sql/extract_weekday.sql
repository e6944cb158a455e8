SELECT row_ord, {{weekday_in text=checkout_line_item}} AS class_day FROM payments
