-- uses: analytics/latest_payments
SELECT f.source_system, f.source_event_id, f.customer_id, f.amount, f.currency,
       r.source_event_id AS retry_source_event_id,
       (epoch_us(r.event_timestamp) - epoch_us(f.event_timestamp)) // 1000000 AS seconds_to_retry
FROM latest_payments f
LEFT JOIN latest_payments r
       ON r.status = 'completed' AND r.source_system = f.source_system AND r.customer_id = f.customer_id
      AND r.counterparty_id IS NOT DISTINCT FROM f.counterparty_id
      AND r.counterparty_name IS NOT DISTINCT FROM f.counterparty_name
      AND r.amount = f.amount AND r.currency = f.currency
      AND r.event_timestamp > f.event_timestamp AND r.event_timestamp <= f.event_timestamp + INTERVAL 24 HOUR
WHERE f.status = 'failed' AND f.customer_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY f.source_system, f.source_event_id ORDER BY r.event_timestamp, r.source_event_id) = 1
