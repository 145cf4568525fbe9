-- uses: ingest/checked_lines
SELECT * EXCLUDE (metadata__card_number, metadata__mcc_code, metadata__account_number, error_codes, landed_at),
       2 AS schema_version
FROM checked_lines
WHERE source_system = 'transfers'
