-- uses: plan_dim
SELECT plan_key, {integer: i.tier} AS tier, {integer: days_supply} AS supply_code, channel,
       {number: dollars} AS copay, {number: fraction} AS coinsurance,
       CASE WHEN copay IS NULL AND coinsurance IS NULL THEN 'none'
            WHEN copay IS NULL THEN 'coinsurance'
            WHEN coinsurance > 0 THEN 'lesser' ELSE 'copay' END AS cost_kind
FROM insulin_costs UNPIVOT INCLUDE NULLS ((dollars, fraction) FOR channel IN (
    (copay_amt_pref_insln, coin_amt_pref_insln) AS 'pref',
    (copay_amt_nonpref_insln, coin_amt_nonpref_insln) AS 'nonpref',
    (copay_amt_mail_pref_insln, coin_amt_mail_pref_insln) AS 'mail_pref',
    (copay_amt_mail_nonpref_insln, coin_amt_mail_nonpref_insln) AS 'mail_nonpref'
)) i
JOIN plan_dim ON plan_key = {plan_key: i}
WHERE suppressed_yn IS DISTINCT FROM 'Y'
