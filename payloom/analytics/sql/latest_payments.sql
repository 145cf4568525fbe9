SELECT * FROM payment_events
WHERE source_event_id <> ''
QUALIFY row_number() OVER (PARTITION BY source_system, source_event_id ORDER BY loaded_at DESC, event_id DESC) = 1
