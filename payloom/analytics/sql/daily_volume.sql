SELECT event_timestamp::DATE AS payment_date, payment_type, count(*) AS txn_count,
       sum(amount)::DOUBLE AS total_amount, currency
FROM payment_events
GROUP BY ALL
ORDER BY payment_date, payment_type, currency
