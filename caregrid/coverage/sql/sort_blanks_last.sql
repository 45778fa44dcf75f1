-- uses: plan_dim, name_forms
WITH keyed AS (
    SELECT plan_key, plan_name, premium, max(length(norm_name)) OVER ()::INTEGER AS width,
           regexp_extract_all(norm_name, '[0-9]+|[^0-9]+') AS runs
    FROM plan_dim LEFT JOIN name_forms ON raw_name = nullif(plan_name, '')
),
padded AS (
    SELECT *, CASE WHEN runs IS NOT NULL THEN coalesce(array_to_string(
                  [if(regexp_matches(run, '^[0-9]'), lpad(run, width, '0'), run) FOR run IN runs], ''
              ), '') END AS name_key
    FROM keyed
)
SELECT plan_key, plan_name, premium,
       row_number() OVER (ORDER BY name_key NULLS LAST, plan_key) AS name_asc_no,
       row_number() OVER (ORDER BY name_key DESC NULLS LAST, plan_key) AS name_desc_no,
       row_number() OVER (ORDER BY premium DESC NULLS LAST, plan_key) AS premium_desc_no
FROM padded
