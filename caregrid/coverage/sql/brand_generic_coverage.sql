-- uses: resolve_drug_names
WITH drugs AS (
    SELECT rxcui, brand_generic = 'brand' AS is_brand, array_to_string(
        [regexp_replace(piece, '(?s) [0-9].*', '') FOR piece IN string_split(lower(drug_name), ' / ')],
        ' / '
    ) AS molecule
    FROM resolve_drug_names WHERE brand_generic <> '' AND tty NOT IN ('GPCK', 'BPCK')
),
counts AS (
    SELECT molecule,
           count(DISTINCT rxcui) FILTER (NOT is_brand) AS generic_drugs,
           count(DISTINCT rxcui) FILTER (is_brand) AS brand_drugs,
           count(DISTINCT formulary_id) FILTER (NOT is_brand) AS g,
           count(DISTINCT formulary_id) FILTER (is_brand) AS b,
           count(DISTINCT formulary_id) AS either,
           (SELECT nullif(count(DISTINCT formulary_id), 0) FROM formulary_listings) AS f
    FROM drugs LEFT JOIN formulary_listings USING (rxcui)
    WHERE {trim: molecule} <> '' GROUP BY molecule
)
SELECT molecule, generic_drugs, brand_drugs, {r1: g / f * 100} AS generic_pct,
       {r1: b / f * 100} AS brand_pct, either - b AS n_generic_only, either - g AS n_brand_only
FROM counts WHERE generic_drugs > 0 AND brand_drugs > 0
