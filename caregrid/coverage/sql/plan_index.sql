-- uses: plan_dim, plan_service_area, formulary_stats, county_states
WITH served AS (
    SELECT plan_key, string_agg(DISTINCT state_code, ',' ORDER BY state_code) AS states
    FROM plan_service_area JOIN county_states USING (county_code) GROUP BY plan_key
),
excluded AS (
    SELECT contract_id, plan_id, count(*) AS n
    FROM plan_drug_files WHERE file_kind = 'excluded' GROUP BY contract_id, plan_id
)
SELECT plan_key, row_number() OVER (ORDER BY plan_key) - 1 AS plan_idx, contract_name, plan_name,
       plan_type, snp, premium, deductible, suppressed_yn,
       coalesce(formulary_idx, -1) AS formulary_idx, n_drugs, pa_pct, st_pct, ql_pct,
       coalesce(n, 0) AS n_excluded, coalesce(states, '') AS states
FROM plan_dim
LEFT JOIN formulary_stats USING (formulary_id)
LEFT JOIN excluded USING (contract_id, plan_id)
LEFT JOIN served USING (plan_key)
