SELECT source_system, count(*) AS total, count(*) FILTER (status = 'failed') AS failed,
       ((20000 * failed + total) // (2 * total)) / 100 AS failure_rate_pct
FROM payment_events
GROUP BY source_system
ORDER BY failure_rate_pct DESC, source_system
