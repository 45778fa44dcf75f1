-- uses: drug_index, labelled_listings, named_exclusions, named_indications
SELECT rxcui, drug_name, section, ref_id, tier, ql_amount, ql_days, detail
FROM drug_index JOIN (
    SELECT rxcui, 'formulary' AS section, formulary_id AS ref_id, tier, ql_amount, ql_days,
           status AS detail
    FROM labelled_listings
    UNION ALL
    SELECT rxcui, 'excluded', contract_plan, tier, ql_amount, ql_days, plan_name FROM named_exclusions
    UNION ALL
    SELECT rxcui, 'indication', contract_plan, NULL, NULL, NULL, disease FROM named_indications
) USING (rxcui)
