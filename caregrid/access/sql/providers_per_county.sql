-- uses: provider_roster, largest_overlap
SELECT fips, count(*) AS eye_providers
FROM provider_roster JOIN largest_overlap ON zip5 = zcta GROUP BY fips
