-- uses: plan_dim
WITH versions AS (
    SELECT formulary_id, rxcui, ndc, {integer: formulary_version} AS version_no,
           min({integer: tier_level_value}) AS tier,
           count(*) FILTER (prior_authorization_yn = 'Y') > 0 AS pa,
           count(*) FILTER (step_therapy_yn = 'Y') > 0 AS st,
           count(*) FILTER (quantity_limit_yn = 'Y') > 0 AS ql
    FROM formulary_listings WHERE {trim: ndc} <> '' AND version_no IS NOT NULL GROUP BY 1, 2, 3, 4
),
compared AS (
    SELECT n.*, o.version_no AS old_version, o.tier AS old_tier, o.pa AS old_pa, o.st AS old_st,
           o.ql AS old_ql,
           coalesce(n.tier > o.tier, false) OR n.pa > o.pa OR n.st > o.st OR n.ql > o.ql AS tightens,
           coalesce(n.tier < o.tier, false) OR n.pa < o.pa OR n.st < o.st OR n.ql < o.ql AS loosens
    FROM versions n ASOF JOIN versions o
      ON n.formulary_id = o.formulary_id AND n.rxcui = o.rxcui AND n.ndc = o.ndc
     AND n.version_no > o.version_no
)
SELECT formulary_id, rxcui, ndc, version_no, old_version, tier, pa, st, ql,
       old_tier, old_pa, old_st, old_ql,
       CASE WHEN tightens AND loosens THEN 'mixed' WHEN tightens THEN 'tighter'
            WHEN loosens THEN 'looser' ELSE 'unclear' END AS direction,
       coalesce(n, 0) AS n_plans
FROM compared LEFT JOIN (SELECT formulary_id, count(*) AS n FROM plan_dim GROUP BY ALL) USING (formulary_id)
WHERE tightens OR loosens OR tier IS DISTINCT FROM old_tier
