WITH RECURSIVE transfers AS (
    SELECT * FROM payment_events
    WHERE status = 'completed' AND payment_type = 'transfer'
      AND customer_id <> '' AND counterparty_id <> '' AND customer_id <> counterparty_id
), trail_ends(account_id, hops, reached_at) AS (
    SELECT counterparty_id, 1, event_timestamp FROM transfers WHERE amount >= 5000 AND currency = 'SAR'
    UNION
    SELECT counterparty_id, hops + 1, event_timestamp
    FROM trail_ends JOIN transfers ON customer_id = account_id AND event_timestamp > reached_at
    WHERE hops < 6
)
SELECT account_id, min(hops) AS min_hops, min(reached_at) AS first_reached_at FROM trail_ends GROUP BY account_id
