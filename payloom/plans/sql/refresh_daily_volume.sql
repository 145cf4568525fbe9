SELECT event_timestamp::DATE AS payment_date, payment_type, currency, count(*) AS txn_count,
       sum(amount)::DOUBLE AS total_amount, max(loaded_at) AS last_loaded_at
FROM payment_events
GROUP BY ALL
