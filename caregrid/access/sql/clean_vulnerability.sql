SELECT {pad5: a.fips} AS fips, {number: rpl_themes} AS svi
FROM area_files a WHERE file_kind = 'svi' AND a.fips IS NOT NULL AND svi >= 0
QUALIFY row_number() OVER (PARTITION BY {pad5: a.fips} ORDER BY line_no) = 1
