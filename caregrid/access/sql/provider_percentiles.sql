WITH volumes AS (
    SELECT rndrng_npi AS npi, min(rndrng_prvdr_state_abrvtn) AS state_code,
           sum({number: tot_srvcs}) AS services
    FROM provider_services GROUP BY npi
),
ranked AS (
    SELECT *, {pct: services} AS national_pct,
           rank() OVER (state ORDER BY services NULLS LAST)
               + (count(*) OVER (PARTITION BY state_code, services) - 1) / 2 AS state_rank,
           count(services) OVER state AS n, count(DISTINCT services) OVER state AS n_distinct
    FROM volumes WINDOW state AS (PARTITION BY state_code)
)
SELECT npi, state_code, services, national_pct,
       CASE WHEN n_distinct <= 1 THEN 50
            WHEN services IS NOT NULL THEN {r1: 100 * (state_rank / n)} END AS state_score
FROM ranked
