WITH windows AS (
    SELECT source_system, status,
           time_bucket(INTERVAL 15 MINUTE, event_timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM payment_events
)
SELECT source_system, window_start, count(*) AS total, count(*) FILTER (status = 'failed') AS failed,
       100 * failed / total AS failure_rate_pct, failed >= 3 AND 2 * failed >= total AS alert
FROM windows
GROUP BY source_system, window_start
