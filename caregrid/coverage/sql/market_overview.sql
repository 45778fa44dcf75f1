-- uses: formulary_drug, plan_dim, named_exclusions, drug_index
SELECT 'totals' AS section, 'plans' AS item, count(*)::DOUBLE AS amount FROM plan_dim
UNION ALL SELECT 'totals', 'contracts', count(DISTINCT contract_id) FROM plan_dim
UNION ALL SELECT 'totals', 'formularies', count(DISTINCT formulary_id) FROM formulary_drug
UNION ALL SELECT 'totals', 'drugs', count(*) FROM drug_index
UNION ALL SELECT 'totals', 'listings', count(*) FROM formulary_drug
UNION ALL SELECT 'tier_mix', tier::VARCHAR, count(*) FROM formulary_drug WHERE tier IS NOT NULL GROUP BY tier
UNION ALL SELECT 'restrictions', 'pa_pct', {r1: sum(pa::INTEGER) / count(*) * 100} FROM formulary_drug
UNION ALL SELECT 'restrictions', 'st_pct', {r1: sum(st::INTEGER) / count(*) * 100} FROM formulary_drug
UNION ALL SELECT 'restrictions', 'ql_pct', {r1: sum(ql::INTEGER) / count(*) * 100} FROM formulary_drug
UNION ALL SELECT 'exclusions', 'rows', count(*) FROM named_exclusions
UNION ALL SELECT 'exclusions', 'drugs', count(DISTINCT rxcui) FROM named_exclusions
UNION ALL SELECT 'exclusions', 'contract_plans', count(DISTINCT contract_plan) FROM named_exclusions
UNION ALL SELECT 'plan_types', plan_type, count(*) FROM plan_dim GROUP BY plan_type
UNION ALL SELECT 'snp', snp, count(*) FROM plan_dim WHERE snp IS NOT NULL GROUP BY snp
