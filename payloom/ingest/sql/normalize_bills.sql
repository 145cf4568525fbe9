-- uses: ingest/checked_lines
SELECT * EXCLUDE (metadata__card_number, metadata__mcc_code, metadata__reference_note, error_codes, landed_at),
       2 AS schema_version
FROM checked_lines
WHERE source_system = 'bill_payments'
