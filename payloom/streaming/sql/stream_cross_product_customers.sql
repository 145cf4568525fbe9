-- uses: analytics/cross_product_customers
WITH second_products AS (
    SELECT customer_id, min(event_timestamp) AS qualified_at
    FROM payment_events
    WHERE status = 'completed'
    GROUP BY customer_id, payment_type
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY qualified_at) = 2
)
SELECT * FROM cross_product_customers JOIN second_products USING (customer_id)
