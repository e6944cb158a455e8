WITH repaired AS (
    SELECT * REPLACE ({{repaired_district}} AS postcode)
    FROM {{enriched_payments payments=last_versions}})
SELECT * FROM {{summary_of source=repaired}}
