-- uses: plan_index, plans_by_county, plan_documents
SELECT plan_key, formulary_idx, n_drugs, i.n_excluded,
       (SELECT count(*) FROM plans_by_county c WHERE c.plan_key = i.plan_key) AS n_counties, n_costs
FROM plan_index i JOIN plan_documents USING (plan_key)
