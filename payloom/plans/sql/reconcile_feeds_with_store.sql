-- uses: analytics/latest_payments plans/latest_lines
SELECT source_system,
       CASE WHEN s.event_id IS NULL THEN 'feed_only'
            WHEN f.row_id IS NULL THEN 'store_only'
            WHEN f.amount <> s.amount OR f.currency <> s.currency THEN 'money_differs'
            WHEN f.status <> s.status THEN 'status_differs'
            ELSE 'same' END AS outcome,
       coalesce(f.currency, s.currency) AS currency, count(*) AS payment_count,
       coalesce(sum(f.amount), 0)::DOUBLE AS feed_amount, coalesce(sum(s.amount), 0)::DOUBLE AS stored_amount
FROM latest_lines f FULL JOIN latest_payments s USING (source_system, source_event_id)
GROUP BY 1, 2, 3
