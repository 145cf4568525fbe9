WITH objects AS (
    SELECT record_id, CASE WHEN json_valid(metadata) THEN metadata END AS document FROM event_records
)
SELECT record_id, 'metadata__' || member.key AS column_name, member.value ->> '$' AS value
FROM objects, json_each(document) AS member
WHERE json_type(document) = 'OBJECT' AND member.type <> 'NULL'
