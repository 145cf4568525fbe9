-- uses: dashboard/kpi_summary dashboard/volume_by_type dashboard/daily_txn_count
-- uses: dashboard/status_distribution dashboard/filtered_failure_rate
SELECT 'kpi' AS panel, *
FROM (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM kpi_summary) ON COLUMNS(*) INTO NAME label VALUE value)
UNION ALL SELECT 'volume_by_type', * FROM volume_by_type
UNION ALL SELECT 'daily_txn_count', event_date::VARCHAR, txn_count FROM daily_txn_count
UNION ALL SELECT 'status_distribution', * FROM status_distribution
UNION ALL SELECT 'failure_rate', * FROM filtered_failure_rate
