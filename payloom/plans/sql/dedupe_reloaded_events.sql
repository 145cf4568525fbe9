SELECT event_id, source_system, source_event_id, customer_id, counterparty_id, counterparty_name, amount, currency,
       event_timestamp, status, payment_type, payment_method, loaded_at, count(*) OVER payment AS copies
FROM payment_events
WINDOW payment AS (PARTITION BY source_system, source_event_id, CASE WHEN source_event_id = '' THEN event_id END)
QUALIFY row_number() OVER (payment ORDER BY loaded_at DESC, event_id DESC) = 1
