-- uses: access_select, attributed_services, participating_entities, trial_sites, payment_records, affiliation_records, latest_drug_spend, policy_articles
WITH cohort AS (SELECT DISTINCT npi FROM attributed_services JOIN access_select USING (unit_id))
SELECT 'providers' AS table_name, unit_id, count(hcpcs) AS n_rows, count(DISTINCT npi) AS n_ids
FROM access_select LEFT JOIN attributed_services USING (unit_id) GROUP BY unit_id
UNION ALL SELECT 'entities', unit_id, count(line_no), count(DISTINCT entity_id)
FROM access_select LEFT JOIN participating_entities USING (unit_id) GROUP BY unit_id
UNION ALL SELECT 'trials', unit_id, count(nct_id), count(DISTINCT nct_id)
FROM access_select LEFT JOIN trial_sites USING (unit_id) GROUP BY unit_id
UNION ALL SELECT 'payments', 'all', count(*), count(DISTINCT npi)
FROM payment_records JOIN cohort USING (npi)
WHERE contains(specialty, 'Ophthalmology') AND state_code <> ''
  AND state_code IN (SELECT unnest(string_split(states, ',')) FROM access_select)
UNION ALL SELECT 'affiliations', 'all', count(*), count(DISTINCT npi)
FROM affiliation_records JOIN cohort USING (npi)
UNION ALL SELECT 'drug_spend', 'all', count(*), count(DISTINCT hcpcs) FROM latest_drug_spend
UNION ALL SELECT 'articles', 'all', count(*), count(DISTINCT article_id) FROM policy_articles
