-- uses: pooled_scorecards, unit_documents, top_providers
WITH sizes AS (
    SELECT unit_id, count(*) FILTER (section = 'action') AS n_actions,
           count(*) FILTER (section = 'provider') AS n_top_providers,
           count(*) FILTER (section = 'trial') AS n_trial_sites,
           coalesce(sum(amount) FILTER (section = 'drug'), 0) AS drug_services
    FROM unit_documents GROUP BY unit_id
)
SELECT unit_id, unit_name, mac, composite, n_actions, n_top_providers, npi AS top_npi,
       n_trial_sites, drug_services
FROM pooled_scorecards JOIN sizes USING (unit_id)
LEFT JOIN (FROM top_providers WHERE place_no = 1) USING (unit_id)
WHERE pool = 'shortlist'
