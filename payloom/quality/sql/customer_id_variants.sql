WITH spellings AS (
    SELECT customer_id, count(*) AS event_count, regexp_replace(trim(lower(customer_id), ' '), ' +', ' ', 'g') AS form
    FROM payment_events
    GROUP BY customer_id
)
SELECT customer_id, event_count, first(customer_id) OVER (alike ORDER BY event_count DESC, customer_id) AS usual_id,
       (sum(event_count) OVER alike)::BIGINT AS merged_event_count
FROM spellings
WHERE form <> ''
WINDOW alike AS (PARTITION BY form)
QUALIFY customer_id <> usual_id
