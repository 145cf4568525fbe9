-- uses: dashboard/selected_events
SELECT customer_id, count(DISTINCT payment_type) AS products, count(*) AS txns, sum(amount)::DOUBLE AS total_spend
FROM selected_events
WHERE status = 'completed'
GROUP BY customer_id
HAVING products >= 2
ORDER BY sum(amount) DESC, customer_id
LIMIT 15
