-- uses: page_records, billing_codes
WITH spend AS (FROM page_records WHERE dataset = 'drug_spend'),
fields AS (
    SELECT name, try_cast(regexp_extract(name, '[0-9]+$') AS INTEGER) AS suffix
    FROM (SELECT DISTINCT unnest(json_keys(record)) AS name FROM spend)
),
chosen AS (
    SELECT max(suffix) FILTER (name SIMILAR TO 'Tot_Spndng_[0-9]+') AS data_year,
           arg_max(name, suffix) FILTER (name SIMILAR TO 'Tot_Spndng_[0-9]+') AS spending_field,
           arg_max(name, suffix) FILTER (name SIMILAR TO 'Tot_Clms_[0-9]+') AS claims_field
    FROM fields
)
SELECT page_id, record_no, hcpcs, data_year,
       {number: record ->> coalesce(spending_field, 'Tot_Spndng')} AS spending,
       {number: record ->> coalesce(claims_field, 'Tot_Clms')} AS claims
FROM chosen, spend JOIN billing_codes ON hcpcs = (record ->> 'HCPCS_Cd')
WHERE drug_class IS NOT NULL
