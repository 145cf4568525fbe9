"""Entry points that run the data quality reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from payloom.ingest import feeds, records
from payloom.quality import history, monitors
from payloom.sources.feeds import FEEDS
from payloom.sources.tables import read_history, read_table


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw feed column for blanks, padding, cardinality and length."""
    return monitors.column_profile(
        {feed: read_table(spark, data_dir, feed.table) for feed in FEEDS}
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns producers added to or dropped from their files, and when."""
    return monitors.schema_drift(read_table(spark, data_dir, "feed_files"))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event-to-arrival delay of valid rows per feed and delivery date."""
    return monitors.lateness(
        feeds.get_valid_events(feeds.read_feed_tables(spark, data_dir))
    )


def contract_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records per received date and error code."""
    return monitors.contract_violations(
        records.upgrade(read_table(spark, data_dir, "event_records"))
    )


def feed_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of one or more full hours in each feed's deliveries, including ongoing gaps."""
    return monitors.delivery_gaps(feeds.read_feed_tables(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new payments and duplicates from retries or reruns for each load date."""
    return history.load_audit(read_history(spark, data_dir))


def customer_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map customer IDs that differ only in case or whitespace to their most frequent variant."""
    return history.customer_id_variants(read_history(spark, data_dir))
