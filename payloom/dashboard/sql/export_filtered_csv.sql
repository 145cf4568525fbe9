SELECT * REPLACE (
           coalesce(counterparty_id, '') AS counterparty_id,
           coalesce(counterparty_name, '') AS counterparty_name,
           coalesce(payment_method, '') AS payment_method,
           coalesce(metadata__card_number, '') AS metadata__card_number,
           coalesce(metadata__mcc_code, '') AS metadata__mcc_code,
           coalesce(metadata__reference_note, '') AS metadata__reference_note,
           coalesce(metadata__account_number, '') AS metadata__account_number),
       event_timestamp::DATE AS event_date, amount::DOUBLE AS amt
FROM payment_events
WHERE payment_type IN ('card_transaction', 'transfer') AND status IN ('completed', 'failed')
  AND currency IN ('SAR', 'USD') AND event_date BETWEEN DATE '2025-04-05' AND DATE '2025-05-20'
  AND amount BETWEEN 5 AND 2000
