-- uses: chosen_plans
WITH sizes AS (SELECT contract_id, count(*)::INTEGER AS n_plans FROM chosen_plans GROUP BY contract_id),
per_drug AS (
    SELECT contract_id, rxcui, count(DISTINCT plan_key) AS n
    FROM chosen_plans JOIN plan_drug_files USING (contract_id, plan_id)
    WHERE file_kind = 'excluded' GROUP BY contract_id, rxcui
)
SELECT contract_id, n_plans, count(*) FILTER (n = n_plans) AS n_shared, count(rxcui) AS n_any
FROM sizes LEFT JOIN per_drug USING (contract_id) GROUP BY contract_id, n_plans
