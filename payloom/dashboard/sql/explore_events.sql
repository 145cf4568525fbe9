-- uses: dashboard/selected_events
SELECT event_id, source_system, customer_id, amt, currency, status, payment_type, event_date
FROM selected_events
ORDER BY event_timestamp, event_id
LIMIT 100
