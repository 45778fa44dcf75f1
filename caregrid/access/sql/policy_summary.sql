-- uses: policy_articles
SELECT count(*) AS n_articles,
       count(*) FILTER (article_id IN ('52451', 'A52451')) > 0 AS anchor_present,
       max(last_update) AS last_update, if(count(*) > 0, 75, 50)::DOUBLE AS policy_score
FROM policy_articles
