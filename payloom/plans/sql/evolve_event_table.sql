-- uses: plans/loaded_records
WITH documents AS (
    SELECT received_at::DATE AS day, CASE WHEN json_valid(metadata) THEN metadata END AS document
    FROM event_records
    WHERE schema_version = 2 AND record_id IN (SELECT record_id FROM loaded_records)
), cells AS (
    SELECT 'metadata__' || member.key AS column_name, day,
           CASE WHEN member.type <> 'NULL' THEN member.value ->> '$' END AS value
    FROM documents, json_each(document) AS member
    UNION ALL BY NAME
    SELECT * FROM (SELECT COLUMNS('^metadata__') FROM payment_events)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, CASE WHEN count(day) = count(*) THEN min(day) END AS added_on,
       count(value) AS filled_count, count(DISTINCT value) AS distinct_count,
       (SELECT count(*) FROM payment_events) + (SELECT count(*) FROM loaded_records) AS row_count
FROM cells
GROUP BY column_name
