-- uses: largest_overlap
WITH blanks AS (
    SELECT 'plan_info' AS source_name, count(*) AS n_rows, count(nullif(trim(COLUMNS(*), ' '), ''))
    FROM plan_info
    UNION ALL BY NAME
    SELECT 'formulary_listings' AS source_name, count(*) AS n_rows, count(nullif(trim(COLUMNS(*), ' '), ''))
    FROM formulary_listings
    UNION ALL BY NAME
    SELECT 'plan_costs' AS source_name, count(*) AS n_rows, count(nullif(trim(COLUMNS(*), ' '), ''))
    FROM (SELECT * EXCLUDE line_no FROM plan_costs)
    UNION ALL BY NAME
    SELECT 'insulin_costs' AS source_name, count(*) AS n_rows, count(nullif(trim(COLUMNS(*), ' '), ''))
    FROM insulin_costs
    UNION ALL BY NAME
    SELECT 'geo_locator' AS source_name, count(*) AS n_rows, count(nullif(trim(COLUMNS(*), ' '), ''))
    FROM geo_locator
    UNION ALL BY NAME
    SELECT 'clinicians' AS source_name, count(*) AS n_rows, count(nullif(trim(COLUMNS(*), ' '), ''))
    FROM (SELECT * EXCLUDE line_no FROM clinicians)
    UNION ALL BY NAME
    SELECT 'provider_services' AS source_name, count(*) AS n_rows, count(nullif(trim(COLUMNS(*), ' '), ''))
    FROM provider_services
    UNION ALL BY NAME
    SELECT 'excluded' AS source_name, count(*) AS n_rows, count(nullif(trim(COLUMNS(*), ' '), ''))
    FROM (SELECT * EXCLUDE (file_kind, disease) FROM plan_drug_files WHERE file_kind = 'excluded')
    UNION ALL BY NAME
    SELECT 'indication' AS source_name, count(*) AS n_rows, count(nullif(trim(COLUMNS(*), ' '), ''))
    FROM (SELECT contract_id, plan_id, rxcui, disease FROM plan_drug_files WHERE file_kind = 'indication')
),
joins(source_name, column_name, n_rows, n_good) AS (
    SELECT 'plan_costs', 'plan_key', count(*),
           count(*) FILTER ({plan_key: c} IN (SELECT {plan_key: p} FROM plan_info p)) FROM plan_costs c
    UNION ALL SELECT 'insulin_costs', 'plan_key', count(*),
           count(*) FILTER ({plan_key: c} IN (SELECT {plan_key: p} FROM plan_info p)) FROM insulin_costs c
    UNION ALL SELECT kind, 'contract_plan', count(file_kind),
           count(*) FILTER (contract_id || '_' || plan_id IN (SELECT contract_id || '_' || plan_id FROM plan_info))
    FROM (VALUES ('excluded'), ('indication')) kinds(kind) LEFT JOIN plan_drug_files ON file_kind = kind
    GROUP BY kind
    UNION ALL SELECT 'plan_info', 'formulary_id', count(*),
           count(*) FILTER (formulary_id IN (SELECT formulary_id FROM formulary_listings)) FROM plan_info
    UNION ALL SELECT 'clinicians', 'zip_code', count(*),
           count(*) FILTER (left(zip_code, 5) IN (SELECT zcta FROM largest_overlap)) FROM clinicians
    UNION ALL SELECT 'provider_services', 'rndrng_prvdr_zip5', count(*),
           count(*) FILTER (rndrng_prvdr_zip5 IN (SELECT zcta FROM largest_overlap)) FROM provider_services
)
SELECT check_name, source_name, column_name, n_rows, n_rows - n_good AS n_failed,
       if(n_rows = 0, 0, n_failed / n_rows) AS fail_rate
FROM (
    SELECT 'joined' AS check_name, * FROM joins
    UNION ALL BY NAME
    SELECT 'filled' AS check_name, *
    FROM (UNPIVOT blanks ON COLUMNS(* EXCLUDE (source_name, n_rows)) INTO NAME column_name VALUE n_good)
)
