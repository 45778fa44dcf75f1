-- uses: plan_dim, drug_dim, formulary_drug, retail_terms, resolve_drug_names, counted_plans
WITH baskets AS (
    SELECT 'selected' AS basket, rxcui FROM drug_dim WHERE selected
    UNION ALL
    SELECT 'eye', rxcui FROM drug_dim JOIN resolve_drug_names USING (rxcui)
    WHERE contains(lower(drug_name), 'eye drops')
),
priced AS (
    SELECT basket, plan_key, premium, pa OR st OR ql AS restricted,
           if(cost_kind = 'copay' AND suppressed_yn IS DISTINCT FROM 'Y', amount, NULL) AS copay
    FROM plan_dim JOIN formulary_drug USING (formulary_id) JOIN baskets USING (rxcui)
    LEFT JOIN retail_terms USING (plan_key, tier)
),
offers AS (
    SELECT basket, plan_key, premium, count(*) AS n_covered,
           count(*) FILTER (NOT restricted) AS n_unrestricted, count(copay) AS n_copay,
           sum(copay) AS copay_total
    FROM priced GROUP BY ALL
)
SELECT basket, fips,
       (row_number() OVER (PARTITION BY basket, fips
           ORDER BY n_covered DESC, n_unrestricted DESC, premium NULLS LAST, plan_key))::INTEGER AS rank_no,
       plan_key, n_covered, n_unrestricted, n_copay, copay_total, premium
FROM (SELECT fips, plan_key FROM counted_plans) JOIN offers USING (plan_key)
QUALIFY rank_no <= 4
