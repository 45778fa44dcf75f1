-- uses: unit_rollup, attributed_services, billing_codes
WITH sums AS (
    SELECT unit_id, medicare_benes,
           coalesce(sum(services) FILTER (hcpcs = '67028'), 0) AS inj_services,
           coalesce(sum(services) FILTER (hcpcs = '92134'), 0) AS imaging_services,
           count(DISTINCT npi) FILTER (hcpcs = '67028') AS injectors,
           coalesce(sum(services) FILTER (drug_class = 'biosimilar'), 0) AS biosimilars,
           coalesce(sum(services) FILTER (drug_class IS NOT NULL), 0) AS drugs
    FROM unit_rollup LEFT JOIN attributed_services USING (unit_id) LEFT JOIN billing_codes USING (hcpcs)
    GROUP BY unit_id, medicare_benes
)
SELECT unit_id, inj_services, imaging_services, injectors,
       {r1: 1000 * inj_services / nullif(medicare_benes, 0)} AS inj_per_1k_benes,
       if(drugs = 0, 0, {r1: 100 * biosimilars / drugs}) AS biosimilar_share_pct
FROM sums
