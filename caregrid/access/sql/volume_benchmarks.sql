WITH billed AS (SELECT hcpcs_cd AS hcpcs, {number: tot_srvcs} AS services FROM provider_services)
SELECT DISTINCT hcpcs, services, count(*) OVER (PARTITION BY hcpcs, services) AS n_rows,
       (rank() OVER (PARTITION BY hcpcs ORDER BY services) + (n_rows - 1) / 2)
           / count(*) OVER (PARTITION BY hcpcs) AS percentile
FROM billed WHERE services IS NOT NULL
