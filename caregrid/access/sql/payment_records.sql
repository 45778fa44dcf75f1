-- uses: page_records
SELECT page_id, record_no, record ->> 'record_id' AS record_id,
       record ->> 'covered_recipient_npi' AS npi,
       record ->> 'covered_recipient_specialty_1' AS specialty,
       record ->> 'recipient_state' AS state_code,
       {number: record ->> 'total_amount_of_payment_usdollars'} AS amount,
       record ->> 'date_of_payment' AS paid_on
FROM page_records WHERE dataset = 'payments'
