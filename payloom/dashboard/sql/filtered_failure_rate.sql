-- uses: dashboard/selected_events
SELECT source_system, round_even(1000 * count(*) FILTER (status = 'failed') / count(*), 0) / 10 AS failure_rate_pct
FROM selected_events
GROUP BY source_system
ORDER BY source_system
