-- uses: ingest/valid_lines
SELECT event_timestamp::DATE AS event_date, source_system, count(*) AS event_count, sum(amount)::DOUBLE AS total_amount,
       event_date BETWEEN DATE '2025-06-30' AND DATE '2025-07-02' AS reloaded
FROM valid_lines
WHERE reloaded OR landed_at::DATE < DATE '2025-07-04'
GROUP BY ALL
