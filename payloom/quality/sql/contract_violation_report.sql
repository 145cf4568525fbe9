-- uses: ingest/checked_records
SELECT received_at::DATE AS received_date, error_code, count(*) AS record_count,
       count(*) FILTER (len(load_codes) = 1) AS sole_cause_count, min(record_id) AS example_record_id
FROM (SELECT *, unnest(load_codes) AS error_code FROM checked_records)
GROUP BY ALL
