-- uses: assign_units
WITH winners AS (
    SELECT zcta, fips, coalesce({number: land_area}, 0) AS land
    FROM area_files WHERE file_kind = 'overlap' AND zcta IS NOT NULL AND fips IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zcta ORDER BY land DESC, line_no DESC) = 1
)
SELECT zcta, fips, land AS land_area, unit_id FROM winners LEFT JOIN assign_units USING (fips)
