-- uses: age_band_pages, population_from_age_bands, population_estimates
WITH usable AS (
    SELECT page_id FROM age_band_pages
    WHERE page_id = (SELECT max(page_id) FROM api_pages WHERE dataset = 'age_bands')
)
SELECT fips, pop_total, pop65, 'survey' AS origin
FROM population_from_age_bands JOIN usable USING (page_id) WHERE fips IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fips ORDER BY row_no) = 1
UNION ALL
SELECT *, 'estimates' FROM population_estimates WHERE NOT EXISTS (FROM usable)
