-- uses: plan_dim
WITH requests(request_no, query) AS (VALUES (1, 'gold'), (2, 'élite'), (3, 'g'))
SELECT request_no,
       (row_number() OVER (PARTITION BY request_no ORDER BY plan_key) - 1)::INTEGER AS row_no,
       plan_key, plan_name
FROM plan_dim JOIN requests ON contains(lower(plan_name), query) AND length(query) >= 2
QUALIFY row_no BETWEEN 1 AND 10
