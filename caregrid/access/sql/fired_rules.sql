-- uses: pooled_scorecards
SELECT pool, unit_id, 1 AS rule_no, 'market_access' AS role_name,
       'supply' AS metric_1, supply AS value_1, 'ma_pct' AS metric_2, ma_pct AS value_2
FROM pooled_scorecards WHERE supply <= 45 AND ma_pct >= 45
UNION ALL SELECT pool, unit_id, 2, 'market_access', 'n_articles', n_articles, NULL, NULL
FROM pooled_scorecards WHERE n_articles >= 1
UNION ALL SELECT pool, unit_id, 3, 'market_access', 'n_entities', n_entities, NULL, NULL
FROM pooled_scorecards WHERE n_entities >= 3
UNION ALL SELECT pool, unit_id, 4, 'science_liaison', 'trial_count', trial_count, NULL, NULL
FROM pooled_scorecards WHERE trial_count >= 1
UNION ALL SELECT pool, unit_id, 5, 'science_liaison', 'trial_count', trial_count, 'utilization', utilization
FROM pooled_scorecards WHERE trial_count = 0 AND utilization >= 60
UNION ALL SELECT pool, unit_id, 6, 'medical_affairs', 'biosimilar_share_pct', biosimilar_share_pct,
                 'injectors', injectors
FROM pooled_scorecards WHERE biosimilar_share_pct <= 10 AND injectors >= 1
UNION ALL SELECT pool, unit_id, 7, 'medical_affairs', 'access_risk', access_risk, NULL, NULL
FROM pooled_scorecards WHERE access_risk >= 70
UNION ALL SELECT pool, unit_id, 8, 'medical_affairs', 'injectors', injectors, NULL, NULL
FROM pooled_scorecards WHERE injectors <= 2
