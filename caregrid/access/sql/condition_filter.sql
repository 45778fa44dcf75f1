SELECT 1 AS list_no, * FROM clinicians WHERE pri_spec LIKE 'OPHTHALMOLOGY'
UNION ALL SELECT 2, * FROM clinicians WHERE contains(pri_spec, 'OPHTHALMOLOGY') AND state_code = 'TX'
UNION ALL SELECT 3, * FROM clinicians WHERE pri_spec LIKE 'OP%Y' AND zip_code LIKE '_____'
