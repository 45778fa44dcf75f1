-- uses: billing_codes
SELECT article_id, title,
       try_cast(regexp_extract({trim: last_updated}, '^\d\d\d\d-\d\d-\d\d') AS DATE) AS last_update
FROM policy_files
WHERE file_kind = 'article' AND article_id IN (
    SELECT article_id FROM policy_files JOIN billing_codes ON hcpcs = {trim: hcpc_code_id}
    WHERE file_kind = 'hcpc'
)
