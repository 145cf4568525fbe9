-- uses: ingest/checked_lines
SELECT * EXCLUDE (error_codes) FROM checked_lines WHERE error_codes = ''
