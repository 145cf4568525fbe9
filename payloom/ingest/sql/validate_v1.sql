-- uses: ingest/checked_records
SELECT record_id, len(v1_codes) = 0 AS valid, coalesce(array_to_string(v1_codes, ','), '') AS error_codes
FROM checked_records
