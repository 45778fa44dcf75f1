-- uses: formulary_drug, resolve_drug_names
SELECT formulary_id, rxcui,
       row_number() OVER (PARTITION BY formulary_id ORDER BY drug_name, rxcui) AS row_no,
       drug_name, brand_generic, tier, pa, st, ql, ql_amount, ql_days, selected
FROM formulary_drug JOIN resolve_drug_names USING (rxcui)
