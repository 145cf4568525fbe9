WITH selections AS (
    SELECT filter_id::VARCHAR AS selection, * FROM saved_filters
    UNION ALL BY NAME SELECT 'all' AS selection
), taken AS (
    SELECT selection, payment_events.*
    FROM selections
    JOIN payment_events
      ON (source_systems IS NULL OR list_contains(source_systems, source_system))
     AND (payment_types IS NULL OR list_contains(payment_types, payment_type))
     AND (statuses IS NULL OR list_contains(statuses, status))
     AND (currencies IS NULL OR list_contains(currencies, currency))
     AND (date_from IS NULL OR event_timestamp::DATE >= date_from)
     AND (coalesce(date_to, date_from) IS NULL OR event_timestamp::DATE <= coalesce(date_to, date_from))
     AND (amount_min IS NULL OR amount >= amount_min)
     AND (amount_max IS NULL OR amount <= amount_max)
), headlines AS (
    SELECT selection, count(event_id) AS events, count(*) FILTER (status = 'completed') AS completed,
           count(*) FILTER (status = 'failed') AS failed, count(*) FILTER (status = 'pending') AS pending,
           coalesce(sum(amount), 0)::DOUBLE AS volume, (SELECT count(*) FROM payment_events) AS unfiltered_events
    FROM selections LEFT JOIN taken USING (selection)
    GROUP BY selection
), figures AS (
    SELECT selection, 'kpi' AS panel, label, value
    FROM (UNPIVOT headlines ON COLUMNS(* EXCLUDE (selection)) INTO NAME label VALUE value)
    UNION ALL SELECT selection, 'volume_by_type', payment_type, sum(amount)::DOUBLE FROM taken GROUP BY ALL
    UNION ALL SELECT selection, 'daily_txn_count', event_timestamp::DATE::VARCHAR, count(*) FROM taken GROUP BY ALL
    UNION ALL SELECT selection, 'status_distribution', status, count(*) FROM taken GROUP BY ALL
    UNION ALL
    SELECT selection, 'failure_rate', source_system,
           round_even(1000 * count(*) FILTER (status = 'failed') / count(*), 0) / 10
    FROM taken GROUP BY ALL
), customers AS (
    SELECT selection, customer_id, count(DISTINCT payment_type) AS top_products, count(*) AS top_txns,
           sum(amount)::DOUBLE AS top_spend,
           row_number() OVER (PARTITION BY selection ORDER BY sum(amount) DESC, customer_id) AS place
    FROM taken
    WHERE status = 'completed'
    GROUP BY selection, customer_id
    HAVING top_products >= 2
    QUALIFY place <= 15
)
SELECT selection, panel, 0 AS position, label, value FROM figures
UNION ALL
SELECT selection, panel, place::INT, customer_id, value
FROM (UNPIVOT customers ON top_products, top_txns, top_spend INTO NAME panel VALUE value)
UNION ALL
SELECT selection, 'preview', (row_number() OVER earliest)::INT AS place, event_id, amount::DOUBLE
FROM taken
WINDOW earliest AS (PARTITION BY selection ORDER BY event_timestamp, event_id)
QUALIFY place <= 100
