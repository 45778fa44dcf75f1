-- uses: largest_overlap
SELECT line_no, entity_id, entity_name, usps AS state_code, left(zip_code, 5) AS zip5, unit_id
FROM area_files LEFT JOIN largest_overlap z ON z.zcta = left(zip_code, 5)
WHERE file_kind = 'entity' AND upper(participating) = 'TRUE'
