WITH cells AS (
    SELECT strftime(event_timestamp::DATE, '%Y-%m') AS event_month, source_system, payment_type, status, currency,
           count(*) AS event_count, sum(amount)::DOUBLE AS total_amount,
           count(DISTINCT nullif(customer_id, '')) AS customer_count
    FROM payment_events
    GROUP BY CUBE (event_month, source_system, payment_type, status, currency)
)
SELECT coalesce(COLUMNS(['event_month', 'source_system', 'payment_type', 'status', 'currency']), '*'),
       event_count, total_amount, customer_count
FROM cells
WHERE event_count > 0
