SELECT * FROM {{summary_of source=transactions}}
