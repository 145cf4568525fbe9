-- uses: ingest/checked_records
WITH verdicts AS (
    SELECT 1 AS contract_version, schema_version, source_system, len(v1_codes) = 0 AS passes FROM checked_records
    UNION ALL
    SELECT 2, schema_version, source_system, len(v2_codes) = 0 FROM checked_records
)
SELECT contract_version, coalesce(schema_version::VARCHAR, 'absent') AS declared_version,
       coalesce(source_system, 'absent') AS source_system,
       count(*) AS total, count(*) FILTER (passes) AS valid, count(*) FILTER (NOT passes) AS errors
FROM verdicts
GROUP BY 1, 2, 3
