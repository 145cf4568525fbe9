-- uses: dashboard/selected_events
SELECT status, count(*) AS txn_count FROM selected_events GROUP BY status ORDER BY txn_count DESC, status
