SELECT * EXCLUDE (loaded_at) REPLACE (
    amount::VARCHAR AS amount,
    strftime(event_timestamp::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS event_timestamp)
FROM payment_events
