-- uses: ingest/valid_lines
WITH delays AS (
    SELECT source_system, landed_at::DATE AS delivery_date,
           floor((epoch_us(landed_at) - epoch_us(event_timestamp)) / 1e6)::BIGINT AS delay
    FROM valid_lines
)
SELECT source_system, delivery_date, count(*) AS event_count, count(*) FILTER (delay > 86400) AS late_count,
       list(delay ORDER BY delay)[(50 * event_count + 99) // 100] AS median_delay,
       list(delay ORDER BY delay)[(95 * event_count + 99) // 100] AS p95_delay,
       max(delay) AS max_delay
FROM delays
GROUP BY source_system, delivery_date
