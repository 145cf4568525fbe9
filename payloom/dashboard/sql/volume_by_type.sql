-- uses: dashboard/selected_events
SELECT payment_type, sum(amount)::DOUBLE AS amt FROM selected_events GROUP BY payment_type ORDER BY 2, 1
