-- uses: formulary_drug, plan_dim, plan_service_area
WITH offers AS (
    SELECT rxcui, count(plan_key) AS n_plans, count(DISTINCT contract_id) AS n_contracts
    FROM formulary_drug LEFT JOIN plan_dim USING (formulary_id) GROUP BY rxcui
),
areas AS (SELECT DISTINCT formulary_id, county_code FROM plan_dim JOIN plan_service_area USING (plan_key)),
places AS (
    SELECT rxcui, count(DISTINCT county_code) AS n_counties
    FROM formulary_drug LEFT JOIN areas USING (formulary_id) GROUP BY rxcui
)
SELECT * FROM offers JOIN places USING (rxcui)
