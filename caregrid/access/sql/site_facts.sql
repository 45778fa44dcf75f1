-- uses: unit_rollup, participating_entities, trial_sites, unit_injectors, affiliation_records
WITH tied AS (
    SELECT unit_id, EXISTS (
        FROM affiliation_records a WHERE a.npi = i.npi AND facility_type ILIKE '%hospital%'
    ) AS at_hospital
    FROM unit_injectors i
)
SELECT unit_id,
       (SELECT count(*) FROM participating_entities e WHERE e.unit_id = u.unit_id) AS n_entities,
       (SELECT count(DISTINCT nct_id) FROM trial_sites t WHERE t.unit_id = u.unit_id) AS trial_count,
       coalesce((SELECT sum(at_hospital::INTEGER) / count(*) FROM tied WHERE tied.unit_id = u.unit_id), 0)
           AS hospital_share
FROM unit_rollup u
