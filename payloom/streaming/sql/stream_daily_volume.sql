-- uses: ingest/valid_lines
SELECT event_timestamp::DATE AS payment_date, payment_type, currency, count(*) AS txn_count,
       sum(amount)::DOUBLE AS total_amount
FROM valid_lines
GROUP BY ALL
