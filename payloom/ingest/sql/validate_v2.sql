-- uses: ingest/checked_records
SELECT record_id, len(v2_codes) = 0 AS valid, coalesce(array_to_string(v2_codes, ','), '') AS error_codes
FROM checked_records
