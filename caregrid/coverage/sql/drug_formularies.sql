-- uses: labelled_listings, plan_dim
WITH users AS (
    SELECT formulary_id, count(*) AS n_plans,
           string_agg(DISTINCT contract_name, '; ' ORDER BY contract_name)
               FILTER (contract_name <> '') AS sponsors
    FROM plan_dim GROUP BY formulary_id
)
SELECT rxcui, formulary_id,
       row_number() OVER (
           PARTITION BY rxcui ORDER BY coalesce(nullif(tier, 0), 99), formulary_id
       ) AS row_no,
       tier, ql_amount, ql_days, restrictions,
       coalesce(n_plans, 0) AS n_plans, coalesce(sponsors, '') AS sponsors
FROM labelled_listings LEFT JOIN users USING (formulary_id)
