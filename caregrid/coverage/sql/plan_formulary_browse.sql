-- uses: plan_dim, formulary_drug, resolve_drug_names
SELECT plan_key, rxcui, formulary_id, drug_name, tier, pa, st, ql, ql_amount, ql_days,
       count(*) OVER (PARTITION BY plan_key) AS n_matches
FROM plan_dim JOIN formulary_drug USING (formulary_id) JOIN resolve_drug_names USING (rxcui)
WHERE contains(lower(drug_name), 'umab 100 mg') OR starts_with(rxcui, 'umab 100 mg')
