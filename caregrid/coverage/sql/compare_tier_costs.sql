-- uses: chosen_plans, retail_terms
WITH tiers AS (SELECT DISTINCT contract_id, tier FROM chosen_plans JOIN retail_terms USING (plan_key))
SELECT plan_key, tier, contract_id, coalesce(channel, 'none') AS channel,
       coalesce(cost_kind, 'not_offered') AS cost_kind, amount, min_amount, max_amount
FROM chosen_plans JOIN tiers USING (contract_id) LEFT JOIN retail_terms USING (plan_key, tier)
