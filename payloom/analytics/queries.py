"""Query entry points that run the analytics on the event history stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from payloom.analytics import (
    customers,
    estimates,
    merchants,
    risk,
    standard,
    transfers,
    trends,
)
from payloom.operators.projection import union_all
from payloom.sinks.output import store
from payloom.sources.tables import read_history, read_table
from payloom.workspace import output_path


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment count and total amount per day, payment type and currency."""
    return standard.daily_volume(read_history(spark, data_dir))


def failure_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event failure rate per source system."""
    return standard.failure_rate_by_source(read_history(spark, data_dir))


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (counterparty, payment type) pairs by total amount."""
    return standard.top_counterparties(read_history(spark, data_dir))


def currency_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and the total, average, minimum and maximum amount per currency."""
    return standard.currency_breakdown(read_history(spark, data_dir))


def cross_product_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers with completed payments in two or more products."""
    return standard.cross_product_customers(read_history(spark, data_dir))


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily volume with a moving average, month-to-date total and week-over-week ratio."""
    return trends.daily_volume_trend(read_history(spark, data_dir))


def failure_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily failure rates and flag spikes of at least twice the rate of the previous seven days."""
    return trends.failure_rate_spikes(read_history(spark, data_dir))


def monthly_counterparty_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten counterparties per month, product and currency, with share and previous rank."""
    return trends.monthly_counterparty_ranking(read_history(spark, data_dir))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per customer across cards, transfers and bills."""
    return customers.customer_360(read_history(spark, data_dir))


def product_adoption_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by product adoption order, with the average days to adopt a second product."""
    return customers.product_adoption_paths(read_history(spark, data_dir))


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention across the version 1 archive and the current history."""
    archive = read_table(spark, data_dir, "legacy_events")
    return customers.monthly_cohort_retention(
        union_all([archive, read_history(spark, data_dir)])
    )


def recurring_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills that customers paid for three or more consecutive months."""
    return customers.recurring_bills(read_history(spark, data_dir))


def stale_pending_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that have been pending for at least three days and never reached a final status."""
    return risk.stale_pending_payments(read_history(spark, data_dir))


def failed_payment_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed payment to its successful retry within 24 hours, if any."""
    return risk.failed_payment_retries(read_history(spark, data_dir))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card payments that were charged again under a new id within two minutes."""
    return risk.duplicate_charges(read_history(spark, data_dir))


def customer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 1-hour and 24-hour customer activity at each event, for limits and risk checks."""
    return risk.customer_velocity(read_history(spark, data_dir))


def transfer_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily transfer outflow, inflow and running net position."""
    return transfers.compute_net_flows(read_history(spark, data_dir))


def transfer_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components of the completed transfer graph."""
    return transfers.find_account_components(read_history(spark, data_dir))


def transfer_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the transfer graph."""
    return transfers.compute_account_pagerank(read_history(spark, data_dir))


def trace_transferred_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that transfers of 5,000 SAR or more could have reached within six hops."""
    return transfers.trace_funds(read_history(spark, data_dir))


def merchant_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each merchant name to its cluster of spelling variants."""
    return merchants.cluster_merchant_names(read_history(spark, data_dir))


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily customer sketches and use them to estimate daily, weekly and monthly active customers."""
    sketches = estimates.build_daily_customer_sketches(read_history(spark, data_dir))
    return estimates.active_customers(
        store(sketches, output_path(spark, output_dir, "customer_sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amount per product and currency."""
    return estimates.estimate_amount_quantiles(read_history(spark, data_dir))


def approx_frequent_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counterparties with at least 1% of a product's payments, with estimated counts."""
    return estimates.find_frequent_counterparties(read_history(spark, data_dir))


def approx_product_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly customer overlap between each pair of products."""
    return estimates.estimate_product_overlap(read_history(spark, data_dir))


def stratified_event_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a weighted, stratified audit sample that covers rare sources, statuses and currencies."""
    return estimates.stratified_sample(read_history(spark, data_dir), seed=seed)
