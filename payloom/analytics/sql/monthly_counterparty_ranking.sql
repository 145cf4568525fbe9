WITH totals AS (
    SELECT date_trunc('month', event_timestamp)::DATE AS event_month, payment_type, currency,
           coalesce(counterparty_name, counterparty_id) AS counterparty, sum(amount) AS total
    FROM payment_events
    WHERE status = 'completed' AND counterparty <> ''
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (peers ORDER BY total DESC, counterparty) AS place, sum(total) OVER peers AS everyone
    FROM totals
    WINDOW peers AS (PARTITION BY event_month, payment_type, currency)
)
SELECT r.event_month, r.payment_type, r.currency, r.place AS rank, r.counterparty, r.total::DOUBLE AS total_amount,
       r.total::DOUBLE / nullif(r.everyone, 0)::DOUBLE AS share, p.place AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.payment_type = r.payment_type AND p.currency = r.currency AND p.counterparty = r.counterparty
                  AND p.event_month + INTERVAL 1 MONTH = r.event_month
WHERE r.place <= 10
