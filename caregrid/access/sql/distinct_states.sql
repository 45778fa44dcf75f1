-- uses: plan_index, access_select
WITH pieces AS (
    SELECT 'plans' AS list_name, plan_key AS id, unnest(string_split(states, ',')) AS state_code
    FROM plan_index
    UNION SELECT 'selection', unit_id, unnest(string_split(states, ',')) FROM access_select
)
SELECT list_name, state_code,
       row_number() OVER (PARTITION BY list_name ORDER BY state_code)::INTEGER AS row_no,
       count(*) AS n_rows
FROM pieces WHERE state_code <> '' GROUP BY list_name, state_code
