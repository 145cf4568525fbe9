SELECT source_system, source_event_id, customer_id, amount, currency, event_timestamp,
       ((SELECT epoch_us(max(loaded_at)) FROM payment_events) - epoch_us(event_timestamp)) // 3600000000 AS age_hours
FROM payment_events
WHERE source_event_id <> ''
WINDOW payment AS (PARTITION BY source_system, source_event_id)
QUALIFY bool_and(status = 'pending') OVER payment
    AND row_number() OVER (payment ORDER BY event_timestamp, event_id) = 1
    AND event_timestamp + INTERVAL 72 HOUR <= (SELECT max(loaded_at) FROM payment_events)
