-- uses: analytics/daily_volume analytics/failure_rate_by_source analytics/top_counterparties
-- uses: analytics/currency_breakdown analytics/cross_product_customers
SELECT 'daily_volume' AS query_name, concat_ws('|', payment_date, payment_type, currency) AS label,
       txn_count, total_amount AS value
FROM daily_volume
UNION ALL
SELECT 'failure_rate_by_source', source_system, total, failure_rate_pct FROM failure_rate_by_source
UNION ALL
SELECT 'top_counterparties', counterparty || '|' || payment_type, txn_count, total_amount FROM top_counterparties
UNION ALL
SELECT 'currency_breakdown', currency, txn_count, total_amount FROM currency_breakdown
UNION ALL
SELECT 'cross_product_customers', customer_id, total_txns, total_spend FROM cross_product_customers
