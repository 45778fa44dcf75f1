-- uses: page_arrays
SELECT page_id, dataset,
       CASE WHEN elements IS NULL THEN 'bad' WHEN len(elements) = 0 THEN 'empty' ELSE 'ok' END AS page_status,
       coalesce(len(elements), 0) AS n_records
FROM page_arrays
