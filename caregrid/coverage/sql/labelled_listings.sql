-- uses: formulary_drug
SELECT *, printf('%x', 1 + 2 * pa::INTEGER + 4 * st::INTEGER + 8 * ql::INTEGER) AS status,
       CASE WHEN pa OR st OR ql
            THEN concat_ws(' + ', if(pa, 'PA', NULL), if(st, 'ST', NULL), if(ql, 'QL', NULL))
            ELSE 'unrestricted' END AS restrictions
FROM formulary_drug
