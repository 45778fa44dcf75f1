-- uses: access_select, unit_facts, top_providers, drug_volumes, trial_sites, shortlist_actions
SELECT * FROM (
    SELECT unit_id, 'fact' AS section,
           unnest(['pop65', 'ma_pct', 'svi', 'rucc', 'injectors', 'inj_services',
                   'biosimilar_share_pct', 'n_entities', 'trial_count']) AS item,
           NULL::VARCHAR AS detail,
           unnest([pop65, ma_pct, svi, rucc, injectors, inj_services, biosimilar_share_pct,
                   n_entities, trial_count]) AS amount
    FROM unit_facts
    UNION ALL SELECT unit_id, 'provider', npi, last_name, services FROM top_providers
    UNION ALL SELECT unit_id, 'drug', hcpcs, NULL, services FROM drug_volumes
    UNION ALL SELECT unit_id, 'trial', nct_id, facility, NULL FROM trial_sites
    UNION ALL SELECT unit_id, 'action', rule_no::VARCHAR, role_name, value_1 FROM shortlist_actions
) SEMI JOIN access_select USING (unit_id)
