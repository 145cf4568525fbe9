WITH numbered AS (
    SELECT source_system, loaded_at::DATE AS load_date, event_timestamp::DATE AS event_date,
           CASE WHEN source_event_id = '' THEN event_id END AS own_id,
           row_number() OVER (PARTITION BY source_system, source_event_id, own_id, load_date) AS within_day,
           dense_rank() OVER (PARTITION BY source_system, source_event_id, own_id ORDER BY load_date) AS nth_day
    FROM payment_events
)
SELECT load_date, source_system, count(*) AS row_count,
       count(*) FILTER (within_day = 1 AND nth_day = 1) AS new_payments,
       count(*) FILTER (within_day = 1 AND nth_day > 1) AS returning_payments,
       count(*) FILTER (within_day > 1) AS repeated_rows,
       count(*) FILTER (load_date - event_date > 1) AS late_rows
FROM numbered
GROUP BY ALL
