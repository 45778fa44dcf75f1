-- uses: plan_index, plan_dim
SELECT plan_key, i.plan_type, formulary_id, i.premium, i.deductible, n_drugs, pa_pct, st_pct, ql_pct,
       n_excluded
FROM plan_index i JOIN plan_dim USING (plan_key)
