-- uses: counted_plans, formulary_drug, drug_dim
WITH weights AS (SELECT fips, formulary_id, count(*) AS n FROM counted_plans GROUP BY ALL),
totals AS (SELECT fips, count(*) AS n_plans FROM counted_plans GROUP BY fips),
hits AS (
    SELECT rxcui, fips, sum(n) AS covered, sum(if(pa OR st OR ql, 0, n)) AS free
    FROM weights JOIN formulary_drug USING (formulary_id) GROUP BY rxcui, fips
)
SELECT rxcui, fips, n_plans,
       coalesce(covered, 0)::BIGINT AS n_covered, coalesce(free, 0)::BIGINT AS n_unrestricted,
       floor(1000 * n_covered / n_plans + 0.5) / 10 AS covered_pct,
       floor(1000 * n_unrestricted / n_plans + 0.5) / 10 AS unrestricted_pct
FROM drug_dim CROSS JOIN totals LEFT JOIN hits USING (rxcui, fips)
