SELECT cells['id'] AS link_id, cells['Name'] AS link_name
FROM {{loaded_records}} WHERE export_kind = 'payment_links'
