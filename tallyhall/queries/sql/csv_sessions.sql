SELECT cells['Payment Link ID'] AS link_id, cells['Created (UTC)'] AS created,
       cells['Customer Email'] AS email, cells['Customer Name'] AS customer_name
FROM {{loaded_records}} WHERE export_kind = 'checkout_sessions'
