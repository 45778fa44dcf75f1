-- uses: plans_by_county, plan_dim
SELECT fips, plan_key, formulary_id
FROM plans_by_county JOIN plan_dim USING (plan_key)
WHERE plan_type IN ('MA', 'MA_REGIONAL', 'PDP')
  AND formulary_id IN (SELECT formulary_id FROM formulary_listings)
