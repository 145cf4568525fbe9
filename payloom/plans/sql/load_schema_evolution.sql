WITH counts AS (
    SELECT schema_version AS version, count(*) AS row_count, count(COLUMNS(*))
    FROM (FROM legacy_events UNION ALL BY NAME FROM payment_events)
    GROUP BY 1
)
SELECT version AS schema_version, column_name,
       regexp_matches(column_name, '^(counterparty_|metadata__|loaded_at)') AS added, row_count, filled_count
FROM counts UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE (version, row_count))))
