-- uses: unit_injectors, payment_records
WITH received AS (
    SELECT npi, count(*) AS n, coalesce(sum(amount), 0) AS amount
    FROM payment_records WHERE contains(specialty, 'Ophthalmology') GROUP BY npi
)
SELECT unit_id, count(*) AS injectors, count(n) AS paid_injectors,
       coalesce(sum(n), 0)::BIGINT AS n_payments, coalesce(sum(amount), 0) AS total_amount,
       first(npi ORDER BY round(amount * 100) DESC, npi) FILTER (n > 0) AS top_npi
FROM unit_injectors LEFT JOIN received USING (npi) GROUP BY unit_id
