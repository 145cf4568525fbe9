-- uses: ingest/checked_lines
SELECT landed_at::DATE AS delivery_date, source_system, count(*) AS total,
       count(*) FILTER (error_codes = '') AS valid, count(*) FILTER (error_codes <> '') AS errors,
       count(*) FILTER (error_codes = '' AND event_timestamp::DATE < landed_at::DATE) AS late,
       coalesce(sum(amount) FILTER (error_codes = ''), 0)::DOUBLE AS total_amount
FROM checked_lines
GROUP BY ALL
