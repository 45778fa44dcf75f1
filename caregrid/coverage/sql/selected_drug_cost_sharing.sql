-- uses: plan_dim, drug_dim, formulary_drug, formulary_stats, retail_terms
SELECT plan_key, rxcui,
       CASE WHEN n_drugs IS NULL THEN 'no_formulary' WHEN pa IS NULL THEN 'not_listed'
            WHEN pa OR st OR ql THEN 'restricted' ELSE 'unrestricted' END AS coverage,
       tier,
       if(suppressed_yn = 'Y', NULL, coalesce(channel, 'none')) AS channel,
       if(suppressed_yn = 'Y', NULL, coalesce(cost_kind, 'not_offered')) AS cost_kind,
       if(suppressed_yn = 'Y', NULL, amount) AS amount
FROM plan_dim CROSS JOIN (SELECT rxcui FROM drug_dim WHERE selected)
LEFT JOIN formulary_stats USING (formulary_id)
LEFT JOIN formulary_drug USING (formulary_id, rxcui)
LEFT JOIN retail_terms USING (plan_key, tier)
