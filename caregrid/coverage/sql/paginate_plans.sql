-- uses: plan_dim
WITH requests(requested_page) AS (VALUES (-1::BIGINT), (3), (1000000000)),
numbered AS (
    SELECT plan_key, premium,
           row_number() OVER (ORDER BY premium DESC NULLS LAST, plan_key) AS row_no,
           count(*) OVER () AS n_rows, ceil(count(*) OVER () / 50)::BIGINT AS n_pages
    FROM plan_dim
)
SELECT requested_page, row_no, (row_no - 1) // 50 AS page_no, plan_key, premium, n_rows, n_pages
FROM numbered JOIN requests ON (row_no - 1) // 50 = least(greatest(requested_page, 0), n_pages - 1)
