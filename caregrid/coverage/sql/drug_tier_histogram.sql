-- uses: formulary_drug
SELECT rxcui, tier, count(*) AS n_formularies
FROM formulary_drug WHERE tier <> 0 GROUP BY rxcui, tier
