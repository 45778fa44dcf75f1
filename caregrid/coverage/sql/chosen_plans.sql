-- uses: plan_dim
SELECT contract_id, plan_id, plan_key,
       row_number() OVER (PARTITION BY contract_id ORDER BY premium NULLS LAST, plan_key) AS slot
FROM plan_dim
QUALIFY slot <= 4 AND count(*) OVER (PARTITION BY contract_id) >= 2
