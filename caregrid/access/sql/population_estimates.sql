WITH typed AS (
    SELECT line_no, {pad2: state_fp} || {pad3: county_fp} AS fips, {integer: data_year} AS vintage,
           {integer: popestimate}::BIGINT AS pop_total, {integer: age65plus_tot}::BIGINT AS pop65
    FROM area_files WHERE file_kind = 'estimates'
)
SELECT fips, pop_total, pop65 FROM typed
WHERE vintage = (SELECT max(vintage) FROM typed)
  AND fips IS NOT NULL AND pop_total IS NOT NULL AND pop65 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fips ORDER BY line_no) = 1
