-- uses: plan_index
WITH requests(request_no, query) AS (VALUES (1, 'gold'), (2, 'compañía'), (3, 's0'), (4, ''))
SELECT request_no, plan_key, plan_name, contract_name, plan_type,
       count(*) OVER (PARTITION BY request_no) AS n_matches
FROM plan_index JOIN requests
  ON contains(lower(coalesce(plan_name, '')), query)
  OR contains(lower(coalesce(contract_name, '')), query)
  OR starts_with(lower(plan_key), query)
WHERE CASE request_no WHEN 2 THEN plan_type = 'MA'
                      WHEN 4 THEN snp = '2' AND list_contains(string_split(states, ','), 'VA')
                      ELSE true END
