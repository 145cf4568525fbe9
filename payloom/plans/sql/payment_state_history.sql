-- uses: ingest/valid_lines
WITH sightings AS (
    SELECT source_system, source_event_id, customer_id, status, amount, currency,
           coalesce(landed_at, loaded_at) AS valid_from
    FROM (SELECT * FROM payment_events UNION ALL BY NAME SELECT * FROM valid_lines)
    WHERE source_event_id <> ''
    QUALIFY row_number() OVER (PARTITION BY source_system, source_event_id, valid_from
                               ORDER BY row_id DESC NULLS LAST, event_id DESC) = 1
), openings AS (
    SELECT * FROM sightings
    QUALIFY lag((status, amount, currency)) OVER (PARTITION BY source_system, source_event_id ORDER BY valid_from)
            IS DISTINCT FROM (status, amount, currency)
)
SELECT source_system, source_event_id, (row_number() OVER payment)::INT AS version_no, customer_id, status, amount,
       currency, valid_from, lead(valid_from) OVER payment AS valid_to
FROM openings
WINDOW payment AS (PARTITION BY source_system, source_event_id ORDER BY valid_from)
