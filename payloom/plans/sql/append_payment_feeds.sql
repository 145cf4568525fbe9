-- uses: ingest/valid_lines
SELECT event_timestamp::DATE AS event_date, source_system, count(*) AS event_count, sum(amount)::DOUBLE AS total_amount
FROM (FROM payment_events UNION ALL BY NAME FROM valid_lines)
GROUP BY ALL
