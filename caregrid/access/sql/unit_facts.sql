-- uses: unit_rollup, utilization_facts, site_facts, policy_summary
SELECT *, injectors / nullif(pop65, 0) * 10000 AS density, n_entities + hospital_share AS settings
FROM policy_summary, unit_rollup JOIN utilization_facts USING (unit_id) JOIN site_facts USING (unit_id)
