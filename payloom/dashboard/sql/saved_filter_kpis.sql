SELECT filter_id, count(event_id) AS event_count, count(*) FILTER (status = 'completed') AS completed,
       count(*) FILTER (status = 'failed') AS failed, count(*) FILTER (status = 'pending') AS pending,
       coalesce(sum(amount), 0)::DOUBLE AS volume, (SELECT count(*) FROM payment_events) AS unfiltered_count
FROM saved_filters
LEFT JOIN payment_events
       ON (source_systems IS NULL OR list_contains(source_systems, source_system))
      AND (payment_types IS NULL OR list_contains(payment_types, payment_type))
      AND (statuses IS NULL OR list_contains(statuses, status))
      AND (currencies IS NULL OR list_contains(currencies, currency))
      AND (date_from IS NULL OR event_timestamp::DATE >= date_from)
      AND (coalesce(date_to, date_from) IS NULL OR event_timestamp::DATE <= coalesce(date_to, date_from))
      AND (amount_min IS NULL OR amount >= amount_min)
      AND (amount_max IS NULL OR amount <= amount_max)
GROUP BY filter_id
