WITH annual AS (
    SELECT line_no, fips, {integer: data_year} AS vintage,
           {integer: tot_benes}::BIGINT AS medicare_benes, {integer: ma_and_oth_benes}::BIGINT AS ma_benes
    FROM area_files WHERE file_kind = 'enrollment' AND bene_geo_lvl = 'County' AND data_month = 'Year'
)
SELECT fips, medicare_benes, ma_benes, {r1: 100 * ma_benes / medicare_benes} AS ma_pct
FROM annual
WHERE vintage = (SELECT max(vintage) FROM annual)
  AND length(fips) = 5 AND medicare_benes <> 0 AND ma_benes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fips ORDER BY line_no) = 1
