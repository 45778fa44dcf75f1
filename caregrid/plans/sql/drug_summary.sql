-- uses: drug_index, status_matrix, formulary_stats, formulary_drug, plan_dim
WITH covering AS (
    SELECT rxcui, count(*) AS n FROM formulary_drug JOIN plan_dim USING (formulary_id) GROUP BY rxcui
)
SELECT rxcui, drug_name, n_form, cov_pct, pa_pct, excl_plans,
       coalesce(vector, repeat('-', (SELECT count(*) FROM formulary_stats))) AS vector,
       coalesce(n, 0) AS n_covering_plans
FROM drug_index LEFT JOIN status_matrix USING (rxcui) LEFT JOIN covering USING (rxcui)
