SELECT *, postcode IS NULL AND repaired_postcode IS NOT NULL AS recovered
FROM (SELECT row_ord, {{district}} AS postcode, {{repaired_district}} AS repaired_postcode
      FROM payments)
