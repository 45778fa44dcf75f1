-- uses: plan_index, plan_dim, retail_terms
WITH firsts AS (
    SELECT comparison_id, plan_key, min(place) AS place
    FROM (SELECT comparison_id, unnest(plan_keys) AS plan_key,
                 generate_subscripts(plan_keys, 1) AS place FROM plan_picks)
    JOIN plan_dim USING (plan_key) GROUP BY comparison_id, plan_key
),
slots AS (
    SELECT comparison_id, plan_key,
           (row_number() OVER (PARTITION BY comparison_id ORDER BY place))::INTEGER AS slot,
           least(count(*) OVER (PARTITION BY comparison_id), 4) AS n_plans
    FROM firsts QUALIFY slot <= 4 AND n_plans > 1
),
shared AS (
    SELECT comparison_id, count(*) AS n FROM (
        SELECT comparison_id FROM slots JOIN plan_dim USING (plan_key)
        JOIN plan_drug_files USING (contract_id, plan_id) WHERE file_kind = 'excluded'
        GROUP BY comparison_id, n_plans, rxcui HAVING count(DISTINCT plan_key) = n_plans
    ) GROUP BY comparison_id
),
tiers AS (SELECT DISTINCT comparison_id, tier FROM slots JOIN retail_terms USING (plan_key))
SELECT comparison_id, slot,
       unnest(['plan_name', 'plan_type', 'snp', 'premium', 'deductible', 'n_drugs', 'pa_pct',
               'st_pct', 'ql_pct', 'n_excluded', 'n_shared']) AS metric,
       plan_key, unnest([plan_name, plan_type, snp]) AS text_value,
       unnest([NULL, NULL, NULL, premium, deductible, n_drugs, pa_pct, st_pct, ql_pct, n_excluded,
               coalesce(n, 0)]) AS amount,
       NULL::VARCHAR AS channel, NULL::DOUBLE AS min_amount, NULL::DOUBLE AS max_amount
FROM slots JOIN plan_index USING (plan_key) LEFT JOIN shared USING (comparison_id)
UNION ALL
SELECT comparison_id, slot, 'tier_' || tier, plan_key, coalesce(cost_kind, 'not_offered'), amount,
       coalesce(channel, 'none'), min_amount, max_amount
FROM slots JOIN tiers USING (comparison_id) LEFT JOIN retail_terms USING (plan_key, tier)
