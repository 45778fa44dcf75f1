-- uses: pooled_scorecards
SELECT unit_id, injectors, inj_per_1k_benes, biosimilar_share_pct, n_entities, hospital_share,
       trial_count, supply, utilization, drug_mix, site_of_care, policy, trials, access_risk, composite
FROM pooled_scorecards WHERE pool = 'shortlist'
