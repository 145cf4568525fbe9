-- uses: analytics/latest_payments
SELECT source_event_id, customer_id, counterparty_name, amount, currency, event_timestamp,
       lag(source_event_id) OVER alike AS previous_source_event_id,
       (epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER alike)) // 1000000 AS gap_seconds
FROM latest_payments
WHERE status = 'completed' AND source_system = 'cards' AND amount > 0 AND customer_id <> '' AND counterparty_name <> ''
WINDOW alike AS (
    PARTITION BY customer_id, counterparty_name, amount, currency ORDER BY event_timestamp, source_event_id)
QUALIFY event_timestamp <= lag(event_timestamp) OVER alike + INTERVAL 120 SECOND
