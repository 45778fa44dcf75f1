-- uses: resolve_drug_names, county_name_crosswalk, county_metrics
WITH checks(check_name) AS (VALUES ('drug_names'), ('counties'), ('svi')),
ids(check_name, id, matched) AS (
    SELECT 'drug_names', rxcui, origin <> 'none' FROM resolve_drug_names
    UNION ALL SELECT 'counties', county_code, fips IS NOT NULL FROM county_name_crosswalk
    UNION ALL SELECT 'svi', fips, svi IS NOT NULL FROM county_metrics
)
SELECT check_name, count(id) AS n_total, count(*) FILTER (matched) AS n_matched,
       if(n_total = 0, 1, n_matched / n_total) AS match_rate,
       CASE check_name WHEN 'drug_names' THEN match_rate >= 0.99 WHEN 'counties' THEN match_rate >= 0.98
                       ELSE match_rate > 0.9 OR n_total < 10 END AS passed,
       coalesce(array_to_string((list(id ORDER BY id) FILTER (NOT matched))[:20], ','), '') AS first_misses
FROM checks LEFT JOIN ids USING (check_name) GROUP BY check_name
