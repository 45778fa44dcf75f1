-- uses: page_records
SELECT record ->> 'npi' AS npi, record ->> 'facility_type' AS facility_type,
       record ->> 'facility_id' AS facility_id
FROM page_records WHERE dataset = 'affiliations'
