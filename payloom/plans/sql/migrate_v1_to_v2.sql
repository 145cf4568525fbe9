SELECT event_id, source_system, source_event_id, customer_id,
       NULL::VARCHAR AS counterparty_id, NULL::VARCHAR AS counterparty_name, amount, upper(currency) AS currency,
       event_timestamp, status, payment_type, payment_method, '{}' AS metadata, 2 AS schema_version
FROM legacy_events
WHERE source_system IN ('cards', 'transfers', 'bill_payments') AND status IN ('completed', 'failed', 'pending')
  AND payment_type IN ('card_transaction', 'transfer', 'bill_payment')
  AND amount >= 0 AND regexp_full_match(currency, '\p{L}{3}')
