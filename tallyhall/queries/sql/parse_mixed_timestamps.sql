SELECT row_ord, {{mixed_time text=paid}} AS created, {{mixed_time text=refunded}} AS refunded_at
FROM (SELECT row_ord, {{stripped text=created}} AS paid, {{stripped text=refunded_at}} AS refunded
      FROM payments)
