SELECT payment_type, count(*) AS cnt, (((sum(amount) * 10000)::HUGEINT + 50 * cnt) // (100 * cnt)) / 100 AS avg_amt
FROM payment_events
GROUP BY payment_type
ORDER BY cnt DESC, payment_type
