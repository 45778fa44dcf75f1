-- uses: county_states, name_forms
WITH hits AS (
    SELECT county_code, a.state_fp || a.county_fp AS census_fips, a.line_no,
           c.norm_name LIKE '% COUNTY' AS is_county,
           CASE WHEN l.norm_name = c.norm_name THEN 1
                WHEN l.norm_name = c.short_name THEN 2
                WHEN l.short_name = c.short_name THEN 3
                WHEN l.tight_name = c.tight_name THEN 4 END AS probe_no
    FROM county_states s
    JOIN name_forms l ON l.raw_name = s.county
    JOIN area_files a ON a.file_kind = 'census' AND a.usps = s.state_code
    JOIN name_forms c ON c.raw_name = a.county_name
),
best AS (
    SELECT * FROM hits WHERE probe_no IS NOT NULL AND census_fips IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY county_code
        ORDER BY probe_no, if(probe_no = 1 OR is_county, line_no, NULL) DESC NULLS LAST, line_no
    ) = 1
)
SELECT county_code, state_code, census_fips AS fips, probe_no
FROM county_states LEFT JOIN best USING (county_code)
