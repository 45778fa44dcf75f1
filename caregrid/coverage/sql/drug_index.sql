-- uses: drug_dim, named_exclusions, resolve_drug_names, formulary_stats
WITH excluding AS (
    SELECT rxcui, count(DISTINCT contract_plan) AS n FROM named_exclusions GROUP BY rxcui
)
SELECT rxcui, row_number() OVER (ORDER BY drug_name, rxcui) AS row_no, drug_name, brand_generic,
       coalesce(ndc_total, 0) AS ndc_count, coalesce(n_formularies, 0) AS n_form,
       coalesce({r1: n_formularies / (SELECT count(*) FROM formulary_stats) * 100}, 0) AS cov_pct,
       {r1: n_pa / n_formularies * 100} AS pa_pct,
       {r1: n_st / n_formularies * 100} AS st_pct,
       {r1: n_ql / n_formularies * 100} AS ql_pct,
       coalesce(n, 0) AS excl_plans, coalesce(selected, false) AS selected
FROM resolve_drug_names LEFT JOIN drug_dim USING (rxcui) LEFT JOIN excluding USING (rxcui)
WHERE n_formularies > 0 OR n > 0
