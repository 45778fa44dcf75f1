-- uses: age_band_pages
WITH lines AS (
    SELECT page_id, matrix[1] AS header, generate_subscripts(matrix, 1) - 1 AS row_no,
           unnest(matrix) AS cells
    FROM age_band_pages
),
named AS (
    SELECT page_id, row_no, unnest(list_append(header, NULL)) AS name, unnest(cells) AS cell
    FROM lines WHERE row_no > 0
)
SELECT page_id, row_no,
       min(cell) FILTER (name = 'state') || min(cell) FILTER (name = 'county') AS fips,
       coalesce(sum({integer: cell}) FILTER (name = 'B01001_001E'), 0)::BIGINT AS pop_total,
       coalesce(sum({integer: cell}) FILTER (regexp_full_match(name, 'B01001_0(2[0-5]|4[4-9])E')), 0)::BIGINT AS pop65
FROM named GROUP BY page_id, row_no
