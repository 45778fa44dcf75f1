-- uses: county_name_crosswalk
WITH checks(check_name) AS (VALUES ('listings'), ('costs'), ('clinicians'), ('crosswalk')),
keys(check_name, parts) AS (
    SELECT 'listings', [formulary_id, rxcui, ndc] FROM formulary_listings
    UNION ALL SELECT 'costs', [contract_id, plan_id, segment_id, coverage_level, tier, days_supply] FROM plan_costs
    UNION ALL SELECT 'clinicians', [npi] FROM clinicians
    UNION ALL SELECT 'crosswalk', [fips] FROM county_name_crosswalk
),
counts AS (
    SELECT check_name, array_to_string(parts, '|') AS shown, count(*) AS n
    FROM keys WHERE list_count(parts) = len(parts) GROUP BY check_name, parts
)
SELECT check_name, count(n) AS n_keys, count(*) FILTER (n > 1) AS n_repeated_keys,
       (coalesce(sum(n), 0) - n_keys)::BIGINT AS n_extra_rows, n_repeated_keys = 0 AS passed,
       coalesce(array_to_string((list(shown ORDER BY shown) FILTER (n > 1))[:5], ','), '') AS examples
FROM checks LEFT JOIN counts USING (check_name) GROUP BY check_name
