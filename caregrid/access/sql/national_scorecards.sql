-- uses: pooled_scorecards, fired_rules
SELECT unit_id, supply, utilization, drug_mix, site_of_care, policy, trials, access_risk, composite,
       if(composite IS NULL, NULL, rank() OVER (ORDER BY composite DESC NULLS LAST)) AS composite_rank,
       (SELECT count(*) FROM fired_rules r WHERE r.pool = s.pool AND r.unit_id = s.unit_id) AS n_actions
FROM pooled_scorecards s WHERE pool = 'nation'
