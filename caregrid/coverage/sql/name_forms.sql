-- DuckDB has no NFKD. Stripping accents agrees with it except on ligatures and the like.
WITH names AS (
    SELECT county AS raw_name, true AS is_name FROM geo_locator
    UNION SELECT county_name, true FROM area_files
    UNION SELECT plan_name, true FROM plan_info
    UNION SELECT rndrng_prvdr_last_org_name, true FROM provider_services
    UNION SELECT statename, false FROM geo_locator
)
SELECT raw_name, bool_or(is_name) AS is_name,
       trim(regexp_replace(upper(strip_accents(raw_name)), '[^A-Z0-9]+', ' ', 'g')) AS norm_name,
       regexp_replace(
           norm_name,
           ' (CITY AND BOROUGH|CENSUS AREA|MUNICIPALITY|MUNICIPIO|BOROUGH|COUNTY|PARISH|DISTRICT|ISLAND)$',
           ''
       ) AS short_name,
       replace(short_name, ' ', '') AS tight_name
FROM names WHERE raw_name IS NOT NULL GROUP BY raw_name
