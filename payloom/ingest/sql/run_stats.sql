-- uses: ingest/checked_lines
SELECT scope AS source_system, count(row_id) AS total,
       count(*) FILTER (error_codes = '') AS valid, count(*) FILTER (error_codes <> '') AS errors
FROM (VALUES ('cards'), ('transfers'), ('bill_payments'), ('all')) AS scopes(scope)
LEFT JOIN checked_lines ON scope IN (checked_lines.source_system, 'all')
GROUP BY scope
