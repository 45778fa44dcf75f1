-- uses: plan_dim, named_exclusions, named_indications
WITH cost_cells AS (
    SELECT {plan_key: c} AS plan_key,
           unnest([cost_amt_pref, cost_amt_nonpref, cost_amt_mail_pref, cost_amt_mail_nonpref]) AS cell
    FROM plan_costs c
),
insulin_cells AS (
    SELECT {plan_key: i} AS plan_key,
           unnest([copay_amt_pref_insln, copay_amt_nonpref_insln, copay_amt_mail_pref_insln,
                   copay_amt_mail_nonpref_insln]) AS cell
    FROM insulin_costs i
),
c AS (
    SELECT plan_key, count(*) // 4 AS n, sum({number: cell}) AS total,
           count(*) - count({number: cell}) AS n_null
    FROM cost_cells GROUP BY plan_key
),
i AS (SELECT plan_key, count(*) // 4 AS n, sum({number: cell}) AS total FROM insulin_cells GROUP BY 1),
e AS (SELECT contract_plan, count(*) AS n, min(drug_name) AS name FROM named_exclusions GROUP BY 1),
d AS (SELECT contract_plan, count(*) AS n FROM named_indications GROUP BY 1)
SELECT plan_key, coalesce(c.n, 0) AS n_costs, coalesce(i.n, 0) AS n_insulin,
       coalesce(e.n, 0) AS n_excluded, coalesce(d.n, 0) AS n_indications,
       coalesce(c.total, 0) AS cost_amount_sum, coalesce(c.n_null, 0) AS n_null_amounts,
       coalesce(i.total, 0) AS insulin_copay_sum, e.name AS first_excluded_name
FROM (SELECT plan_key, contract_id || '_' || plan_id AS contract_plan FROM plan_dim)
LEFT JOIN c USING (plan_key) LEFT JOIN i USING (plan_key)
LEFT JOIN e USING (contract_plan) LEFT JOIN d USING (contract_plan)
