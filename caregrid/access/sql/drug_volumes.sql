-- uses: attributed_services, billing_codes
SELECT unit_id, hcpcs, drug_class, coalesce(sum(services), 0) AS services
FROM attributed_services JOIN billing_codes USING (hcpcs)
WHERE drug_class IS NOT NULL GROUP BY unit_id, hcpcs, drug_class
