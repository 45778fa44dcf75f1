-- uses: drug_index
WITH requests(request_no, query) AS (VALUES (1, 'umab'), (2, '72'), (3, 'éa]'), (4, ''), (5, 'mg'))
SELECT request_no, rxcui, drug_name, cov_pct, excl_plans,
       count(*) OVER (PARTITION BY request_no) AS n_matches
FROM drug_index JOIN requests ON contains(lower(drug_name), query) OR starts_with(rxcui, query)
WHERE CASE request_no WHEN 2 THEN brand_generic = 'generic' WHEN 3 THEN brand_generic = 'brand'
                      WHEN 4 THEN excl_plans > 0 WHEN 5 THEN selected ELSE true END
