-- uses: clean_counties, attributed_services, trial_sites, participating_entities, largest_overlap
WITH points AS (
    SELECT fips, radians(lat) AS phi, radians(lon) AS lam FROM clean_counties
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND state_code IS DISTINCT FROM 'CT'
),
offered AS (
    SELECT 'injector' AS care_kind, npi AS site_id, zip5 FROM attributed_services WHERE hcpcs = '67028'
    UNION SELECT 'trial', nct_id, zip5 FROM trial_sites
    UNION SELECT 'entity', entity_id, zip5 FROM participating_entities
),
placed AS (SELECT care_kind, site_id, fips AS target FROM offered JOIN largest_overlap ON zcta = zip5),
pairs AS (
    SELECT a.fips, care_kind, target,
           2 * 6371 * asin(sqrt(least(pow(sin((a.phi - b.phi) / 2), 2)
               + cos(a.phi) * cos(b.phi) * pow(sin((a.lam - b.lam) / 2), 2), 1))) AS km
    FROM points a, points b JOIN (SELECT DISTINCT care_kind, target FROM placed) ON target = b.fips
),
closest AS (
    SELECT fips, care_kind, target AS nearest_fips, km AS distance_km FROM pairs
    QUALIFY row_number() OVER (PARTITION BY fips, care_kind ORDER BY round(1000 * km), target <> fips, target) = 1
),
counts AS (
    SELECT fips, care_kind, count(DISTINCT site_id) AS n
    FROM pairs JOIN placed USING (care_kind, target) WHERE round(1000 * km) <= 100000 GROUP BY ALL
)
SELECT fips, care_kind, nearest_fips, distance_km, coalesce(n, 0) AS n_within
FROM (SELECT fips, unnest(['injector', 'trial', 'entity']) AS care_kind FROM points)
LEFT JOIN closest USING (fips, care_kind) LEFT JOIN counts USING (fips, care_kind)
