WITH events AS (
    SELECT DISTINCT *, epoch_us(event_timestamp) AS micros FROM payment_events WHERE customer_id <> ''
)
SELECT event_id, customer_id, event_timestamp,
       count(*) OVER (own RANGE 3599999999 PRECEDING) AS events_1h,
       count(*) OVER (own RANGE 86399999999 PRECEDING) AS events_24h,
       count(*) FILTER (status = 'failed') OVER (own RANGE 86399999999 PRECEDING) AS failed_24h,
       coalesce(sum(amount) FILTER (status = 'completed') OVER (
           PARTITION BY customer_id, currency ORDER BY micros RANGE 86399999999 PRECEDING), 0)::DOUBLE AS amount_24h
FROM events
WINDOW own AS (PARTITION BY customer_id ORDER BY micros)
