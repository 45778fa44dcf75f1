-- uses: channel_terms, plan_dim
SELECT line_no, channel, plan_key,
       row_number() OVER (
           PARTITION BY plan_key, channel
           ORDER BY phase NULLS LAST, tier NULLS LAST, supply NULLS LAST, line_no
       ) AS row_no,
       CASE phase WHEN 0 THEN 'Pre-deductible' WHEN 1 THEN 'Initial coverage'
                  WHEN 3 THEN 'Catastrophic' ELSE phase::VARCHAR END AS phase_label,
       tier,
       CASE supply WHEN 1 THEN '30-day' WHEN 2 THEN '90-day' WHEN 3 THEN 'Other'
                   WHEN 4 THEN '60-day' ELSE supply::VARCHAR END AS supply_label,
       cost_kind, amount, min_amount, max_amount
FROM channel_terms JOIN plan_dim USING (plan_key)
WHERE suppressed_yn IS DISTINCT FROM 'Y'
