SELECT currency, count(*) AS txn_count, sum(amount)::DOUBLE AS total_amount, total_amount / txn_count AS avg_amount,
       min(amount)::DOUBLE AS min_amount, max(amount)::DOUBLE AS max_amount
FROM payment_events
GROUP BY currency
ORDER BY sum(amount) DESC, currency
