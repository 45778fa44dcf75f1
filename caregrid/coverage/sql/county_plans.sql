-- uses: plans_by_county, plan_dim, county_name_crosswalk
WITH counties AS (
    SELECT fips, county AS county_name, state_code
    FROM county_name_crosswalk JOIN geo_locator USING (county_code)
    WHERE fips IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fips ORDER BY county_code) = 1
),
positions AS (SELECT plan_key, row_number() OVER (ORDER BY plan_key) - 1 AS plan_idx FROM plan_dim)
SELECT fips, county_name, state_code, count(plan_idx) AS n_plans,
       coalesce(string_agg(plan_idx::VARCHAR, ',' ORDER BY plan_idx), '') AS plan_positions
FROM counties LEFT JOIN plans_by_county USING (fips) LEFT JOIN positions USING (plan_key)
GROUP BY fips, county_name, state_code
