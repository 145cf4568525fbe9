WITH payments AS (
    SELECT *, date_trunc('month', event_timestamp)::DATE AS paid_month
    FROM payment_events
    WHERE status = 'completed' AND payment_type = 'bill_payment'
      AND customer_id <> '' AND counterparty_id <> '' AND metadata__account_number <> ''
), streaks AS (
    SELECT *, paid_month - to_months((dense_rank() OVER (
               PARTITION BY customer_id, counterparty_id, metadata__account_number ORDER BY paid_month))::INT) AS streak
    FROM payments
)
SELECT customer_id, counterparty_id, metadata__account_number, min(paid_month) AS first_month,
       count(DISTINCT paid_month)::INT AS month_count, count(*) AS payment_count, avg(amount) AS avg_amount,
       count(DISTINCT (amount, currency)) = 1 AS fixed_amount
FROM streaks
GROUP BY customer_id, counterparty_id, metadata__account_number, streak
HAVING month_count >= 3
