-- uses: ingest/number_readings ingest/time_readings
-- Each record with its values read, and its error codes under version 2, under version 1 and on loading.
SELECT r.* REPLACE (n.value AS amount, t.instant AS event_timestamp),
       [code FOR code IN [
           CASE WHEN source_system IS NULL THEN 'missing:source_system' END,
           CASE WHEN source_event_id IS NULL THEN 'missing:source_event_id' END,
           CASE WHEN customer_id IS NULL THEN 'missing:customer_id' END,
           CASE WHEN r.amount IS NULL THEN 'missing:amount' END,
           CASE WHEN currency IS NULL THEN 'missing:currency' END,
           CASE WHEN r.event_timestamp IS NULL THEN 'missing:event_timestamp' END,
           CASE WHEN status IS NULL THEN 'missing:status' END,
           CASE WHEN payment_type IS NULL THEN 'missing:payment_type' END,
           CASE WHEN r.amount IS NOT NULL AND n.text IS NULL THEN 'unparseable:amount' END,
           CASE WHEN r.event_timestamp IS NOT NULL AND t.instant IS NULL THEN 'unparseable:event_timestamp' END,
           CASE WHEN NOT json_valid(metadata) THEN 'unparseable:metadata'
                WHEN json_type(metadata) <> 'OBJECT' THEN 'unparseable:metadata' END,
           CASE WHEN source_system NOT IN ('cards', 'transfers', 'bill_payments') THEN 'bad_enum:source_system' END,
           CASE WHEN status NOT IN ('completed', 'failed', 'pending') THEN 'bad_enum:status' END,
           CASE WHEN payment_type NOT IN ('card_transaction', 'transfer', 'bill_payment')
                THEN 'bad_enum:payment_type' END,
           CASE WHEN n.text IS NOT NULL AND n.value IS NULL THEN 'amount_precision' END,
           CASE WHEN n.value < 0 THEN 'negative_amount' END,
           CASE WHEN NOT regexp_full_match(currency, '\p{L}{3}') THEN 'bad_currency' END
       ] IF code IS NOT NULL] AS v2_codes,
       [code FOR code IN v2_codes
        IF code NOT IN ('unparseable:metadata', 'amount_precision', 'negative_amount', 'bad_currency')] AS v1_codes,
       CASE coalesce(schema_version, 1)
           WHEN 2 THEN v2_codes
           WHEN 1 THEN [code FOR code IN v2_codes IF code <> 'unparseable:metadata']
           ELSE ['unknown_version']
       END AS load_codes
FROM event_records r
LEFT JOIN number_readings n ON n.text = r.amount
LEFT JOIN time_readings t ON t.text = r.event_timestamp
