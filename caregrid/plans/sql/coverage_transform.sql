-- uses: plan_dim, plan_service_area, formulary_drug, drug_dim, check_plan_integrity
WITH counts AS (
    SELECT (SELECT count(*) FROM plan_dim) AS n_plans,
           (SELECT count(DISTINCT contract_id) FROM plan_dim) AS n_contracts,
           (SELECT count(*) FROM plan_service_area) AS n_bridge_rows,
           (SELECT count(*) FROM formulary_drug) AS n_listings,
           (SELECT count(DISTINCT formulary_id) FROM formulary_drug) AS n_formularies,
           (SELECT count(*) FROM drug_dim) AS n_drugs,
           count(*) FILTER (finding = 'no_counties') AS n_plans_without_counties,
           count(*) FILTER (finding = 'orphan_formulary') AS n_orphan_formularies,
           count(*) FILTER (finding = 'multi_formulary') AS n_multi_formulary_plans
    FROM check_plan_integrity
)
SELECT *, n_multi_formulary_plans = 0 AND n_formularies BETWEEN 200 AND 500
          AND n_drugs BETWEEN 2000 AND 50000 AS checks_passed
FROM counts
