SELECT 'source_system' AS dimension, source_system AS value FROM payment_events
UNION SELECT 'payment_type', payment_type FROM payment_events
UNION SELECT 'status', status FROM payment_events
UNION SELECT 'currency', currency FROM payment_events
