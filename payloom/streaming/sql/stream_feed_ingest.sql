-- uses: ingest/valid_lines
SELECT * EXCLUDE (landed_at) FROM valid_lines
