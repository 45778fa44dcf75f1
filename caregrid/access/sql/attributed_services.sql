-- uses: largest_overlap, billing_codes
SELECT unit_id, rndrng_npi AS npi, rndrng_prvdr_last_org_name AS last_name,
       rndrng_prvdr_state_abrvtn AS state_code, rndrng_prvdr_zip5 AS zip5, hcpcs,
       place_of_srvc AS place_of_service, {number: tot_srvcs} AS services,
       {number: tot_benes} AS benes, {number: avg_mdcr_pymt_amt} AS avg_payment
FROM provider_services
JOIN billing_codes ON hcpcs = hcpcs_cd
JOIN largest_overlap ON zcta = rndrng_prvdr_zip5
WHERE unit_id IS NOT NULL
