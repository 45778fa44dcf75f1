-- uses: payment_records
SELECT page_id, record_no, npi, specialty, state_code, amount
FROM payment_records
WHERE contains(specialty, 'Ophthalmology') AND state_code IN ('AL', 'AZ', 'LA', 'NC', 'TX')
