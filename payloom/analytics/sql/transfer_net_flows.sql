WITH transfers AS (
    SELECT *, event_timestamp::DATE AS flow_date
    FROM payment_events
    WHERE status = 'completed' AND payment_type = 'transfer' AND customer_id <> '' AND counterparty_id <> ''
), sides AS (
    SELECT customer_id AS account_id, currency, flow_date, amount AS sent, 0 AS received FROM transfers
    UNION ALL
    SELECT counterparty_id, currency, flow_date, 0, amount FROM transfers
)
SELECT account_id, currency, flow_date, sum(sent) AS sent_amount, sum(received) AS received_amount,
       sum(sum(received) - sum(sent)) OVER (PARTITION BY account_id, currency ORDER BY flow_date) AS running_net
FROM sides
GROUP BY account_id, currency, flow_date
