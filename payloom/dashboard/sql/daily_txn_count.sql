-- uses: dashboard/selected_events
SELECT event_date, count(*) AS txn_count FROM selected_events GROUP BY event_date ORDER BY event_date
