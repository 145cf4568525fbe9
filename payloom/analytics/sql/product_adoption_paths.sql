WITH adoptions AS (
    SELECT customer_id, payment_type, epoch_us(min(event_timestamp)) AS since
    FROM payment_events
    WHERE status = 'completed' AND customer_id <> ''
    GROUP BY ALL
), customers AS (
    SELECT string_agg(payment_type, '>' ORDER BY since, payment_type) AS path, list(since ORDER BY since) AS times
    FROM adoptions
    GROUP BY customer_id
)
SELECT path, count(*) AS customer_count, count(*) / (SELECT count(*) FROM customers) AS customer_share,
       avg(times[2] - times[1]) / 86400e6 AS avg_days_to_second
FROM customers
GROUP BY path
