-- uses: unit_facts, access_select
WITH nation AS (SELECT *, {pct: svi} + {pct: ma_pct} + {pct: rucc} AS risk FROM unit_facts),
shortlist AS (
    SELECT *, {pct: svi} + {pct: ma_pct} + {pct: rucc} AS risk
    FROM unit_facts SEMI JOIN access_select USING (unit_id)
),
scored AS (
    SELECT 'nation' AS pool, *, {score: density} AS supply, {score: inj_per_1k_benes} AS utilization,
           {score: biosimilar_share_pct} AS drug_mix, {score: settings} AS site_of_care,
           policy_score AS policy, {score: trial_count} AS trials, {score: risk} AS access_risk
    FROM nation
    UNION ALL
    SELECT 'shortlist', *, {score: density}, {score: inj_per_1k_benes}, {score: biosimilar_share_pct},
           {score: settings}, policy_score, {score: trial_count}, {score: risk}
    FROM shortlist
)
SELECT *, {r1: supply * (1 / 7) + utilization * (1 / 7) + drug_mix * (1 / 7) + site_of_care * (1 / 7)
               + policy * (1 / 7) + trials * (1 / 7) + access_risk * (1 / 7)} AS composite
FROM scored
