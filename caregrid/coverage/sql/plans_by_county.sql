-- uses: plan_service_area, county_name_crosswalk
SELECT DISTINCT fips, plan_key
FROM plan_service_area JOIN county_name_crosswalk USING (county_code)
WHERE fips IS NOT NULL
