-- uses: ingest/checked_lines
SELECT * EXCLUDE (landed_at) FROM checked_lines
