-- uses: attributed_services
SELECT DISTINCT unit_id, npi FROM attributed_services WHERE hcpcs = '67028'
