-- uses: resolve_drug_names
SELECT contract_id || '_' || plan_id AS contract_plan, rxcui, drug_name, disease
FROM plan_drug_files JOIN resolve_drug_names USING (rxcui)
WHERE file_kind = 'indication'
