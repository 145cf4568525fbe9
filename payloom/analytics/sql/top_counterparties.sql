SELECT coalesce(counterparty_name, counterparty_id) AS counterparty, payment_type,
       count(*) AS txn_count, sum(amount)::DOUBLE AS total_amount
FROM payment_events
WHERE counterparty IS NOT NULL
GROUP BY ALL
ORDER BY sum(amount) DESC, counterparty, payment_type
LIMIT 10
