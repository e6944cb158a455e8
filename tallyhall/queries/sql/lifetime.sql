round(((epoch_us(last_payment) - epoch_us(first_payment)) // 86400000000) / 30, 2)
