-- uses: ingest/checked_lines
WITH hours AS (
    SELECT DISTINCT source_system, date_trunc('hour', landed_at) AS hour_start FROM checked_lines
    UNION ALL
    SELECT unnest(['cards', 'transfers', 'bill_payments']), date_trunc('hour', min(landed_at)) - INTERVAL 1 HOUR
    FROM checked_lines
), gaps AS (
    SELECT h.source_system, h.hour_start + INTERVAL 1 HOUR AS silent_from,
           coalesce(min(later.hour_start), (SELECT max(hour_start) + INTERVAL 1 HOUR FROM hours)) AS silent_until,
           min(later.hour_start) IS NULL AS ongoing
    FROM hours h LEFT JOIN hours later ON later.source_system = h.source_system AND later.hour_start > h.hour_start
    GROUP BY h.source_system, h.hour_start
)
SELECT source_system, silent_from, silent_until, date_diff('hour', silent_from, silent_until) AS silent_hours, ongoing
FROM gaps
WHERE silent_until > silent_from
