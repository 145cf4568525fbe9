WITH daily AS (
    SELECT source_system, event_timestamp::DATE AS event_date, count(*) AS total,
           count(*) FILTER (status = 'failed') AS failed
    FROM payment_events
    GROUP BY ALL
)
SELECT d.*, d.failed / d.total AS failure_rate, sum(b.failed) / sum(b.total) AS baseline_rate,
       coalesce(d.failed >= 3 AND d.failed * sum(b.total) >= 2 * sum(b.failed) * d.total, false) AS is_spike
FROM daily d
LEFT JOIN daily b ON b.source_system = d.source_system AND d.event_date - b.event_date BETWEEN 1 AND 7
GROUP BY d.source_system, d.event_date, d.total, d.failed
