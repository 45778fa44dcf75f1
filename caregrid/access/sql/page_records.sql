-- uses: page_arrays
SELECT page_id, dataset, generate_subscripts(elements, 1) AS record_no, unnest(elements) AS record
FROM page_arrays
