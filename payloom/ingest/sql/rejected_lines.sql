-- uses: ingest/checked_lines
SELECT source_system, row_id, source_event_id, error_codes FROM checked_lines WHERE error_codes <> ''
