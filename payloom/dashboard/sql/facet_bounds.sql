SELECT min(event_timestamp::DATE) AS min_date, max(event_timestamp::DATE) AS max_date,
       min(amount)::DOUBLE AS min_amount, max(amount)::DOUBLE AS max_amount
FROM payment_events
