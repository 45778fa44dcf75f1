WITH ranked AS (
    SELECT *, list_position(['SCD', 'SBD', 'GPCK', 'BPCK', 'SCDG', 'SBDG', 'SCDC', 'SBDC', 'SCDF',
                             'SBDF', 'MIN', 'PIN', 'IN', 'BN', 'DF'], tty) AS priority
    FROM drug_vocabulary
),
main AS (
    SELECT *, 'primary' AS origin FROM ranked
    WHERE sab = 'RXNORM' AND suppress = 'N' AND priority > 0
    QUALIFY row_number() OVER (PARTITION BY rxcui ORDER BY priority, line_no) = 1
),
fallback AS (
    SELECT *, 'secondary' AS origin FROM ranked
    WHERE sab = 'HISTORY' AND drug_name <> '' AND rxcui NOT IN (SELECT rxcui FROM main)
    QUALIFY row_number() OVER (PARTITION BY rxcui ORDER BY line_no) = 1
)
SELECT rxcui,
       if(origin IS NULL, '(unknown)', coalesce(drug_name, '')) AS drug_name,
       coalesce(tty, '') AS tty,
       CASE WHEN tty IN ('SBD', 'BPCK', 'SBDG', 'SBDC', 'SBDF', 'BN') THEN 'brand'
            WHEN priority > 0 AND tty <> 'DF' THEN 'generic' ELSE '' END AS brand_generic,
       coalesce(origin, 'none') AS origin
FROM (SELECT rxcui FROM formulary_listings UNION SELECT rxcui FROM plan_drug_files)
LEFT JOIN (FROM main UNION ALL FROM fallback) USING (rxcui)
