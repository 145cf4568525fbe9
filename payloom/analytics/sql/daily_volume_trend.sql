WITH daily AS (
    SELECT event_timestamp::DATE AS payment_date, payment_type, currency, count(*) AS events, sum(amount) AS amount
    FROM payment_events
    GROUP BY ALL
), calendar AS (
    SELECT DISTINCT payment_type, currency,
           unnest((SELECT generate_series(min(payment_date), max(payment_date), INTERVAL 1 DAY) FROM daily))::DATE
               AS payment_date
    FROM (SELECT DISTINCT payment_type, currency FROM daily)
), series AS (
    SELECT payment_date, payment_type, currency, coalesce(events, 0) AS txn_count, coalesce(amount, 0) AS total
    FROM calendar LEFT JOIN daily USING (payment_date, payment_type, currency)
)
SELECT payment_date, payment_type, currency, txn_count, total::DOUBLE AS total_amount,
       avg(total) OVER (days ROWS 6 PRECEDING) AS avg_amount_7d,
       (sum(total) OVER (PARTITION BY payment_type, currency, date_trunc('month', payment_date)
                         ORDER BY payment_date))::DOUBLE AS month_to_date_amount,
       total::DOUBLE / nullif(lag(total, 7) OVER days, 0)::DOUBLE AS week_ratio
FROM series
WINDOW days AS (PARTITION BY payment_type, currency ORDER BY payment_date)
