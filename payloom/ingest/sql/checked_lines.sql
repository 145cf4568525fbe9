-- uses: ingest/number_readings ingest/time_readings
WITH lines AS (
    SELECT row_id, landed_at, 'cards' AS source_system, 'card_transaction' AS payment_type,
           txn_id AS id, customer_id AS payer, coalesce(merchant_name, '') AS counterparty_name,
           txn_amount AS amount_text, txn_currency AS currency_text, instant AS event_timestamp,
           CASE txn_status WHEN 'approved' THEN 'completed' WHEN 'declined' THEN 'failed'
                           WHEN 'pending' THEN 'pending' END AS status,
           card_type AS method,
           coalesce(card_number, '') AS metadata__card_number, coalesce(mcc_code, '') AS metadata__mcc_code
    FROM card_feed LEFT JOIN time_readings ON text = txn_timestamp
    UNION ALL BY NAME
    SELECT row_id, landed_at, 'transfers' AS source_system, 'transfer' AS payment_type,
           transfer_id AS id, sender_id AS payer, coalesce(receiver_id, '') AS counterparty_id,
           amount AS amount_text, ccy AS currency_text,
           epoch_ms(CASE WHEN regexp_full_match(created_at, ' *[+-]?[0-9]+ *')
                          AND try_cast(created_at AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
                         THEN created_at::BIGINT END)::TIMESTAMPTZ AS event_timestamp,
           CASE state WHEN 'COMPLETED' THEN 'completed' WHEN 'FAILED' THEN 'failed'
                      WHEN 'PROCESSING' THEN 'pending' END AS status,
           transfer_type AS method, coalesce(reference_note, '') AS metadata__reference_note
    FROM transfer_feed
    UNION ALL BY NAME
    SELECT row_id, landed_at, 'bill_payments' AS source_system, 'bill_payment' AS payment_type,
           payment_id AS id, user_id AS payer,
           coalesce(biller_code, '') AS counterparty_id, coalesce(biller_name, '') AS counterparty_name,
           pay_amount AS amount_text, currency_code AS currency_text,
           CASE WHEN regexp_full_match(payment_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?')
                 AND payment_date NOT LIKE '%/0000 %'
                THEN try_strptime(payment_date, '%d/%m/%Y %H:%M')::TIMESTAMPTZ END AS event_timestamp,
           CASE payment_status WHEN 'success' THEN 'completed' WHEN 'failed' THEN 'failed'
                               WHEN 'in_progress' THEN 'pending' END AS status,
           bill_category AS method, coalesce(account_number, '') AS metadata__account_number
    FROM bill_feed
)
SELECT row_id, source_system, coalesce(id, '') AS source_event_id, coalesce(payer, '') AS customer_id,
       counterparty_id, counterparty_name, value AS amount, upper(coalesce(currency_text, '')) AS currency,
       event_timestamp, status, payment_type, coalesce(method, '') AS payment_method,
       metadata__card_number, metadata__mcc_code, metadata__reference_note, metadata__account_number,
       concat_ws(',',
           CASE WHEN text IS NULL THEN 'unparseable:amount' END,
           CASE WHEN event_timestamp IS NULL THEN 'unparseable:event_timestamp' END,
           CASE WHEN status IS NULL THEN 'unmapped_status' END,
           CASE WHEN text IS NOT NULL AND value IS NULL THEN 'amount_precision' END,
           CASE WHEN value < 0 THEN 'negative_amount' END,
           CASE WHEN NOT regexp_full_match(currency, '\p{L}{3}') THEN 'bad_currency' END) AS error_codes,
       landed_at
FROM lines LEFT JOIN number_readings ON text = amount_text
