-- uses: ingest/checked_records
-- The records that a load accepts. An event id that the load has to make up is null here.
SELECT record_id, event_id, source_system, source_event_id, customer_id,
       CASE WHEN r.schema_version = 2 THEN counterparty_id END AS counterparty_id,
       CASE WHEN r.schema_version = 2 THEN counterparty_name END AS counterparty_name,
       amount, upper(currency) AS currency, event_timestamp, status, payment_type, payment_method,
       coalesce(array_to_string(list_sort(list_distinct(json_keys(
           CASE WHEN r.schema_version = 2 THEN metadata END))), ','), '') AS metadata_keys,
       2 AS schema_version
FROM checked_records r
WHERE len(load_codes) = 0
