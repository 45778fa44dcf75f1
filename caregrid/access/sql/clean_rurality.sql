SELECT {pad5: a.fips} AS fips, {integer: attr_value} AS rucc
FROM area_files a
WHERE file_kind = 'rucc' AND attr_name LIKE 'RUCC%' AND a.fips IS NOT NULL AND rucc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {pad5: a.fips} ORDER BY line_no) = 1
