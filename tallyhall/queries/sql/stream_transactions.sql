SELECT * FROM {{transactions}}
