-- uses: population_by_fallback, clean_vulnerability, clean_rurality, enrollment_penetration, providers_per_county
SELECT fips, pop_total, pop65, svi, rucc, medicare_benes, ma_pct,
       coalesce(eye_providers, 0) AS eye_providers
FROM population_by_fallback
LEFT JOIN clean_vulnerability USING (fips) LEFT JOIN clean_rurality USING (fips)
LEFT JOIN enrollment_penetration USING (fips) LEFT JOIN providers_per_county USING (fips)
