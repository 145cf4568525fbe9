-- uses: ingest/valid_lines
SELECT source_system, source_event_id, customer_id, amount, currency, status,
       min(landed_at) OVER payment AS first_landed_at, landed_at AS last_landed_at,
       count(*) OVER payment AS row_count, bool_or(status = 'pending') OVER payment AS was_pending
FROM valid_lines
WHERE source_event_id <> ''
WINDOW payment AS (PARTITION BY source_system, source_event_id)
QUALIFY row_number() OVER (payment ORDER BY landed_at DESC, row_id DESC) = 1
