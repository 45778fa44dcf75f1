-- uses: channel_terms
SELECT plan_key, tier, if(cost_kind = 'not_offered', 'none', t.channel) AS channel,
       cost_kind, amount, min_amount, max_amount
FROM channel_terms t
WHERE phase = 1 AND supply = 1 AND tier IS NOT NULL AND t.channel IN ('pref', 'nonpref')
QUALIFY row_number() OVER (
    PARTITION BY plan_key, tier ORDER BY line_no, cost_kind = 'not_offered', t.channel <> 'pref'
) = 1
