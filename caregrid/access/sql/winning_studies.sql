-- uses: page_records
WITH copies AS (
    SELECT page_id, record_no,
           record ->> '$.protocolSection.identificationModule.nctId' AS nct_id,
           record ->> '$.protocolSection.statusModule.overallStatus' AS overall_status,
           coalesce(record ->> '$.protocolSection.identificationModule.briefTitle', '') AS title,
           json_extract(record, '$.protocolSection.contactsLocationsModule.locations[*]') AS locations
    FROM page_records WHERE dataset = 'studies'
)
SELECT *, count(*) OVER (PARTITION BY nct_id) AS n_copies
FROM copies
WHERE nct_id IS NOT NULL
  AND overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION')
QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY page_id, record_no) = 1
