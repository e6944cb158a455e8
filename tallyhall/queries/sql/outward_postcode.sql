SELECT row_ord, {{district}} AS postcode FROM payments
