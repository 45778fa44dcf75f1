-- uses: county_screen, access_select
SELECT fips, screen_score AS score, unit_id IN (SELECT unit_id FROM access_select) AS selected
FROM county_screen WHERE screen_score IS NOT NULL
