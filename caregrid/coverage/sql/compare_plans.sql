-- uses: chosen_plans, plan_index
WITH cells AS (
    SELECT contract_id, slot,
           unnest(['plan_key', 'plan_type', 'snp', 'premium', 'deductible', 'n_drugs', 'pa_pct',
                   'st_pct', 'ql_pct', 'n_excluded']) AS metric,
           unnest([plan_key, plan_type, snp]) AS txt,
           unnest([NULL, NULL, NULL, premium, deductible, n_drugs, pa_pct, st_pct, ql_pct,
                   n_excluded]) AS num
    FROM chosen_plans JOIN plan_index USING (plan_key)
)
SELECT contract_id, metric,
       min(txt) FILTER (slot = 1) AS text_1, min(txt) FILTER (slot = 2) AS text_2,
       min(txt) FILTER (slot = 3) AS text_3, min(txt) FILTER (slot = 4) AS text_4,
       min(num) FILTER (slot = 1) AS num_1, min(num) FILTER (slot = 2) AS num_2,
       min(num) FILTER (slot = 3) AS num_3, min(num) FILTER (slot = 4) AS num_4
FROM cells GROUP BY contract_id, metric
