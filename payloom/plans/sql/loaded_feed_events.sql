-- uses: ingest/valid_lines
-- The events that a load of the feeds stores, without their ids.
SELECT * EXCLUDE (row_id, landed_at), 2 AS schema_version FROM valid_lines
