-- uses: analytics/latest_payments plans/latest_lines
SELECT source_system, source_event_id, customer_id, counterparty_id, counterparty_name, amount, currency,
       event_timestamp, status, payment_type, payment_method,
       CASE WHEN count(*) OVER payment = 2 THEN 'updated' WHEN row_id IS NULL THEN 'kept' ELSE 'inserted' END AS action
FROM (FROM latest_payments UNION ALL BY NAME FROM latest_lines)
WINDOW payment AS (PARTITION BY source_system, source_event_id)
QUALIFY row_number() OVER (payment ORDER BY row_id NULLS LAST) = 1
