WITH areas AS (
    SELECT line_no, {pad2: {trim: state_fp}} || {pad3: {trim: county_fp}} AS fips,
           cbsa_code, cbsa_title, metro_class
    FROM area_files WHERE file_kind = 'metro'
)
SELECT * EXCLUDE (line_no) FROM areas WHERE fips IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fips ORDER BY line_no) = 1
