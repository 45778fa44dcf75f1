WITH cells AS (
    SELECT line_no, {plan_key: c} AS plan_key, {integer: coverage_level} AS phase,
           {integer: c.tier} AS tier, {integer: days_supply} AS supply, channel,
           {number: kind} AS cost_type, {number: amt} AS cost_amt,
           {number: low} AS cost_min, {number: high} AS cost_max
    FROM plan_costs UNPIVOT INCLUDE NULLS ((kind, amt, low, high) FOR channel IN (
        (cost_type_pref, cost_amt_pref, cost_min_amt_pref, cost_max_amt_pref) AS 'pref',
        (cost_type_nonpref, cost_amt_nonpref, cost_min_amt_nonpref, cost_max_amt_nonpref) AS 'nonpref',
        (cost_type_mail_pref, cost_amt_mail_pref, cost_min_amt_mail_pref,
         cost_max_amt_mail_pref) AS 'mail_pref',
        (cost_type_mail_nonpref, cost_amt_mail_nonpref, cost_min_amt_mail_nonpref,
         cost_max_amt_mail_nonpref) AS 'mail_nonpref'
    )) c
)
SELECT line_no, plan_key, phase, tier, supply, channel,
       CASE coalesce(cost_type, 0) WHEN 0 THEN 'not_offered' WHEN 1 THEN 'copay'
                                   ELSE 'coinsurance' END AS cost_kind,
       CASE cost_kind WHEN 'copay' THEN cost_amt
                      WHEN 'coinsurance' THEN coalesce(cost_amt, 0) END AS amount,
       if(cost_kind = 'coinsurance', nullif(cost_min, 0), NULL) AS min_amount,
       if(cost_kind = 'coinsurance', nullif(cost_max, 0), NULL) AS max_amount
FROM cells
