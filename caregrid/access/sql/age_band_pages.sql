-- uses: page_arrays
SELECT page_id, [json_extract_string(element, '$[*]') FOR element IN elements] AS matrix
FROM page_arrays
WHERE dataset = 'age_bands' AND is_bare
  AND len([1 FOR element IN elements IF json_type(element) <> 'ARRAY']) = 0
