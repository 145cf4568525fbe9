-- uses: ingest/checked_lines
WITH raw_statuses AS (
    SELECT 'cards' AS source_system, row_id, txn_status AS word, ['approved', 'declined', 'pending'] AS words
    FROM card_feed
    UNION ALL
    SELECT 'transfers', row_id, state, ['completed', 'failed', 'processing'] FROM transfer_feed
    UNION ALL
    SELECT 'bill_payments', row_id, payment_status, ['success', 'failed', 'in_progress'] FROM bill_feed
), mended AS (
    SELECT source_system, row_id, error_codes, trim(currency, E' \t\r\n') AS new_currency,
           ['completed', 'failed', 'pending'][list_position(words, lower(trim(word, E' \t\r\n')))] AS new_status,
           [code FOR code IN string_split(error_codes, ',')
            IF NOT (code = 'unmapped_status' AND new_status IS NOT NULL)
           AND NOT (code = 'bad_currency' AND regexp_full_match(new_currency, '\p{L}{3}'))] AS remaining
    FROM checked_lines JOIN raw_statuses USING (source_system, row_id)
    WHERE error_codes <> ''
)
SELECT source_system, row_id, error_codes AS old_error_codes,
       coalesce(array_to_string(remaining, ','), '') AS new_error_codes, len(remaining) = 0 AS recovered,
       CASE WHEN recovered THEN new_status END AS status, CASE WHEN recovered THEN new_currency END AS currency
FROM mended
