-- uses: ingest/valid_lines
SELECT * FROM valid_lines
WHERE source_event_id <> ''
QUALIFY row_number() OVER (PARTITION BY source_system, source_event_id ORDER BY landed_at DESC, row_id DESC) = 1
