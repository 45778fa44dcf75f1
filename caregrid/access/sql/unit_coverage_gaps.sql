-- uses: access_screen, assign_units, counted_plans, formulary_stats, formulary_drug, drug_dim
WITH offers AS (SELECT DISTINCT unit_id, plan_key, formulary_id FROM counted_plans JOIN assign_units USING (fips)),
breadth AS (
    SELECT unit_id, count(*) AS n_plans, sum(n_drugs) / count(*) AS mean_drugs
    FROM offers JOIN formulary_stats USING (formulary_id) GROUP BY unit_id
),
drugs AS (
    SELECT unit_id, rxcui, bool_and(pa OR st OR ql) AS always_restricted
    FROM (SELECT DISTINCT unit_id, formulary_id FROM offers) JOIN formulary_drug USING (formulary_id)
    GROUP BY unit_id, rxcui
),
gaps AS (
    SELECT unit_id, (SELECT count(*) FROM drug_dim) - count(*) AS n_uncovered,
           count(*) FILTER (always_restricted) AS n_always_restricted
    FROM drugs GROUP BY unit_id
)
SELECT unit_id, screen_score, n_plans, mean_drugs, n_uncovered, n_always_restricted
FROM access_screen JOIN breadth USING (unit_id) JOIN gaps USING (unit_id)
