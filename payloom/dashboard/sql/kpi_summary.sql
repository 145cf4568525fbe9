-- uses: dashboard/selected_events
SELECT count(*) AS events, count(*) FILTER (status = 'completed') AS completed,
       count(*) FILTER (status = 'failed') AS failed, count(*) FILTER (status = 'pending') AS pending,
       coalesce(sum(amount), 0)::DOUBLE AS volume, (SELECT count(*) FROM payment_events) AS unfiltered_events
FROM selected_events
