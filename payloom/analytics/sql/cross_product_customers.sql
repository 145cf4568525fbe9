SELECT customer_id, count(DISTINCT payment_type) AS product_count, count(*) AS total_txns,
       sum(amount)::DOUBLE AS total_spend
FROM payment_events
WHERE status = 'completed'
GROUP BY ALL
HAVING product_count >= 2
ORDER BY sum(amount) DESC, customer_id
