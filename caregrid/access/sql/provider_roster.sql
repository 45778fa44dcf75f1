SELECT npi, state_code, left(zip_code, 5) AS zip5
FROM clinicians WHERE pri_spec = 'OPHTHALMOLOGY'
QUALIFY row_number() OVER (PARTITION BY npi ORDER BY line_no) = 1
