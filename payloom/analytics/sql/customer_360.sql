WITH favourites AS (
    SELECT customer_id, coalesce(counterparty_name, counterparty_id) AS top_counterparty
    FROM payment_events
    WHERE status = 'completed' AND top_counterparty <> ''
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, top_counterparty) = 1
), events AS (
    SELECT *, status = 'completed' AS paid FROM payment_events WHERE customer_id <> ''
)
SELECT customer_id, count(*) AS event_count, count(*) FILTER (status = 'failed') AS failed_count,
       min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at,
       count(DISTINCT payment_type) FILTER (paid) AS product_count,
       count(DISTINCT currency) FILTER (paid) AS currency_count,
       coalesce(sum(amount) FILTER (paid AND payment_type = 'card_transaction'), 0)::DOUBLE AS card_spend,
       coalesce(sum(amount) FILTER (paid AND payment_type = 'transfer'), 0)::DOUBLE AS transfer_spend,
       coalesce(sum(amount) FILTER (paid AND payment_type = 'bill_payment'), 0)::DOUBLE AS bill_spend,
       top_counterparty
FROM events LEFT JOIN favourites USING (customer_id)
GROUP BY customer_id, top_counterparty
