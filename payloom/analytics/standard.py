"""The five standard reports that run after every load."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.functions.amounts import money_sum, rounded_ratio
from payloom.functions.text import counterparty_label
from payloom.functions.times import utc_date


def daily_volume(events: DataFrame) -> DataFrame:
    """Compute count and total amount per UTC day, payment type and currency, across all statuses."""
    return (
        events.groupBy(
            utc_date("event_timestamp").alias("payment_date"),
            "payment_type",
            "currency",
        )
        .agg(F.count("*").alias("txn_count"), money_sum().alias("total_amount"))
        .select("payment_date", "payment_type", "txn_count", "total_amount", "currency")
        .orderBy("payment_date", "payment_type", "currency")
    )


def failure_rate_by_source(events: DataFrame) -> DataFrame:
    """Compute the failure percentage per source system, highest first. The denominator includes pending events."""
    return (
        events.groupBy("source_system")
        .agg(
            F.count("*").alias("total"),
            F.count_if(F.col("status") == "failed").alias("failed"),
        )
        .withColumn(
            "failure_rate_pct",
            rounded_ratio(F.col("failed") * 100, F.col("total"), places=2),
        )
        .orderBy(F.desc("failure_rate_pct"), "source_system")
    )


def top_counterparties(events: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` (counterparty, payment type) pairs by total amount."""
    return (
        events.withColumn("counterparty", counterparty_label())
        .filter(F.isnotnull("counterparty"))
        .groupBy("counterparty", "payment_type")
        .agg(F.count("*").alias("txn_count"), F.sum("amount").alias("total_amount"))
        .orderBy(F.desc("total_amount"), "counterparty", "payment_type")
        .withColumn("total_amount", F.col("total_amount").cast("double"))
        .limit(count)
    )


def currency_breakdown(events: DataFrame) -> DataFrame:
    """Compute the count and the total, average, minimum and maximum amount per currency, largest total first."""
    return (
        events.groupBy("currency")
        .agg(
            F.count("*").alias("txn_count"),
            money_sum().alias("total_amount"),
            (money_sum() / F.count("*")).alias("avg_amount"),
            F.min("amount").cast("double").alias("min_amount"),
            F.max("amount").cast("double").alias("max_amount"),
        )
        .orderBy(F.desc("total_amount"), "currency")
    )


def cross_product_customers(events: DataFrame) -> DataFrame:
    """Return customers with completed payments in two or more products, highest spend first."""
    return (
        events.filter(F.col("status") == "completed")
        .groupBy("customer_id")
        .agg(
            F.count_distinct("payment_type").alias("product_count"),
            F.count("*").alias("total_txns"),
            F.sum("amount").alias("total_spend"),
        )
        .filter(F.col("product_count") > 1)
        .orderBy(F.desc("total_spend"), "customer_id")
        .withColumn("total_spend", F.col("total_spend").cast("double"))
    )


@dataclass(frozen=True)
class Report:
    """A standard report definition: its builder, dimension columns, event count column and primary metric column."""

    build: Callable[[DataFrame], DataFrame]
    labels: tuple[str, ...]
    count: str
    value: str


REPORTS = {
    "daily_volume": Report(
        daily_volume,
        ("payment_date", "payment_type", "currency"),
        "txn_count",
        "total_amount",
    ),
    "failure_rate_by_source": Report(
        failure_rate_by_source, ("source_system",), "total", "failure_rate_pct"
    ),
    "top_counterparties": Report(
        top_counterparties,
        ("counterparty", "payment_type"),
        "txn_count",
        "total_amount",
    ),
    "currency_breakdown": Report(
        currency_breakdown, ("currency",), "txn_count", "total_amount"
    ),
    "cross_product_customers": Report(
        cross_product_customers, ("customer_id",), "total_txns", "total_spend"
    ),
}
