-- uses: plan_dim, plan_service_area
SELECT 'multi_formulary' AS finding, {plan_key: p} AS subject, count(DISTINCT formulary_id) AS n
FROM plan_info p GROUP BY 2 HAVING n > 1
UNION ALL
SELECT 'orphan_formulary', formulary_id, count(*)
FROM plan_dim ANTI JOIN formulary_listings USING (formulary_id)
WHERE formulary_id IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'no_counties', {plan_key: p}, count(*)
FROM plan_info p ANTI JOIN plan_service_area ON plan_key = {plan_key: p} GROUP BY 2
