-- uses: clean_counties, clean_metro_crosswalk
SELECT fips, state_code,
       coalesce('cbsa:' || cbsa_code, 'county:' || fips) AS unit_id,
       if(cbsa_code IS NULL, 'county', 'cbsa') AS unit_type,
       if(cbsa_code IS NULL, county_name || ', ' || state_code, cbsa_title) AS unit_name,
       mac
FROM clean_counties
LEFT JOIN (FROM clean_metro_crosswalk WHERE metro_class = 'Metropolitan Statistical Area') USING (fips)
