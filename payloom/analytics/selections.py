"""Event filters and projections shared by the analytics modules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.functions.text import counterparty_label, is_non_empty


def completed(events: DataFrame) -> DataFrame:
    """Filter to events with status ``completed``."""
    return events.filter(F.col("status") == "completed")


def filter_completed_customer_events(events: DataFrame) -> DataFrame:
    """Filter to completed events with a non-empty ``customer_id``."""
    return completed(events).filter(is_non_empty("customer_id"))


def with_counterparty(events: DataFrame) -> DataFrame:
    """Add the ``counterparty`` label column and keep only rows where it is non-empty."""
    return events.withColumn("counterparty", counterparty_label()).filter(
        is_non_empty("counterparty")
    )


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``event_id`` and ``columns``, dropping the duplicate rows left by retried loads."""
    return events.select("event_id", *columns).distinct()
