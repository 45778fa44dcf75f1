WITH parsed AS (SELECT page_id, dataset, if(json_valid(payload), payload, NULL) AS doc FROM api_pages)
SELECT page_id, dataset, json_type(doc) = 'ARRAY' AS is_bare,
       CASE 'ARRAY' WHEN json_type(doc) THEN json_extract(doc, '$[*]')
                    WHEN json_type(doc, '$.results') THEN json_extract(doc, '$.results[*]')
                    WHEN json_type(doc, '$.studies') THEN json_extract(doc, '$.studies[*]')
       END AS elements
FROM parsed
