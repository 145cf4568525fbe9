WITH cells AS (
    SELECT 'cards' AS source_system, column_name, cell
    FROM card_feed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, landed_at))))
    UNION ALL
    SELECT 'transfers', column_name, cell
    FROM transfer_feed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, landed_at))))
    UNION ALL
    SELECT 'bill_payments', column_name, cell
    FROM bill_feed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, landed_at))))
), counted AS (
    SELECT source_system, column_name, nullif(cell, '') AS value,
           count(value) OVER (PARTITION BY source_system, column_name, value) AS frequency
    FROM cells
)
SELECT source_system, column_name, count(*) AS row_count, count(*) - count(value) AS blank_count,
       count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_count, count(DISTINCT value) AS distinct_count,
       coalesce(max(length(value)), 0)::INT AS max_length, first(value ORDER BY frequency DESC, value) AS top_value,
       max(frequency) AS top_count
FROM counted
GROUP BY ALL
