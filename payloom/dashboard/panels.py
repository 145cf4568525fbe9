"""Dashboard KPIs and chart data.

A single scan pre-aggregates the filtered events into an *activity* table: a count and a sum per date,
source, payment type and status. Every KPI and chart is computed from that small table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.analytics.standard import cross_product_customers
from payloom.dashboard.filters import EventFilter
from payloom.functions.amounts import exact_sum, money_sum, rounded_ratio
from payloom.functions.times import utc_date
from payloom.schema import STATUSES

TOP_CUSTOMERS = 15


def summarize_activity(events: DataFrame) -> DataFrame:
    """Aggregate event counts and amounts by date, source, payment type and status."""
    grouped = events.groupBy(
        utc_date("event_timestamp").alias("event_date"),
        "source_system",
        "payment_type",
        "status",
    )
    return grouped.agg(F.count("*").alias("events"), F.sum("amount").alias("amount"))


def status_count_aggs() -> list[Column]:
    """Return one event count aggregate per status for an activity table, aliased to the status name."""
    status = F.col("status")
    event_count = F.col("events")
    return [
        exact_sum(F.when(status == name, event_count)).alias(name) for name in STATUSES
    ]


def kpi_summary(activity: DataFrame) -> DataFrame:
    """Return one row with the event count, per-status counts and total volume, all 0 for empty input."""
    return activity.agg(
        exact_sum("events").alias("events"),
        *status_count_aggs(),
        money_sum().alias("volume")
    )


def volume_by_type(activity: DataFrame) -> DataFrame:
    """Return the total amount per payment type."""
    return activity.groupBy("payment_type").agg(money_sum().alias("amt"))


def daily_txn_count(activity: DataFrame) -> DataFrame:
    """Return the event count per day, omitting days with no events."""
    return activity.groupBy("event_date").agg(F.sum("events").alias("txn_count"))


def status_distribution(activity: DataFrame) -> DataFrame:
    """Return the event count per status, omitting statuses with no events."""
    return activity.groupBy("status").agg(F.sum("events").alias("txn_count"))


def failure_rate(activity: DataFrame) -> DataFrame:
    """Return the percentage of failed events per source, rounded half-even to one decimal place."""
    counts = activity.groupBy("source_system").agg(
        F.sum("events").alias("total"), *status_count_aggs()
    )
    rate = rounded_ratio(
        F.col("failed") * 100, F.col("total"), places=1, halves_to_even=True
    )
    return counts.select("source_system", rate.alias("failure_rate_pct"))


def refresh(events: DataFrame, selection: EventFilter = EventFilter()) -> DataFrame:
    """Compute KPIs and chart data for the filtered events, as rows of ``panel``, ``label`` and ``value``."""
    return compute_panel_metrics(
        summarize_activity(selection.apply(events)),
        events.agg(F.count("*").alias("unfiltered_events")),
    )


def compute_panel_metrics(
    activity: DataFrame, totals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the :func:`refresh` metrics for each ``by`` group in a single pass over an activity table.

    ``totals`` must have one row with ``unfiltered_events`` per group, including groups with no activity.
    """
    event_count = F.col("events")
    amount = F.col("amount")
    status = F.col("status")

    def build_metric(
        panel: str, label: Column, numerator: Column, denominator: Column = event_count
    ) -> Column:
        values = [
            F.lit(panel),
            label.cast("string"),
            numerator.cast("decimal(38,4)"),
            denominator,
        ]
        return F.struct(
            *(
                value.alias(name)
                for value, name in zip(values, ("panel", "label", "part", "whole"))
            )
        )

    status_counts = {name: F.when(status == name, event_count) for name in STATUSES}
    kpis = {"events": event_count, **status_counts, "volume": amount}
    metrics = [
        *(build_metric("kpi", F.lit(label), expr) for label, expr in kpis.items()),
        build_metric("volume_by_type", F.col("payment_type"), amount),
        build_metric("daily_txn_count", F.col("event_date"), event_count),
        build_metric("status_distribution", status, event_count),
        build_metric(
            "failure_rate", F.col("source_system"), status_counts["failed"] * 100
        ),
    ]
    default_kpis = dict.fromkeys(kpis, F.lit(0)) | {
        "unfiltered_events": F.col("unfiltered_events")
    }
    default_metrics = [
        build_metric("kpi", F.lit(label), expr, F.lit(0))
        for label, expr in default_kpis.items()
    ]
    metric_rows = activity.select(*by, F.inline(F.array(*metrics))).union(
        totals.select(*by, F.inline(F.array(*default_metrics)))
    )

    rate = rounded_ratio(
        exact_sum("part"),
        F.greatest(F.sum("whole"), F.lit(1)),
        places=1,
        halves_to_even=True,
    )
    value = F.when(F.col("panel") == "failure_rate", rate).otherwise(money_sum("part"))
    return metric_rows.groupBy(*by, "panel", "label").agg(value.alias("value"))


def top_cross_product_customers(
    events: DataFrame, count: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the ``count`` highest-spending customers with completed payments in multiple products."""
    return (
        cross_product_customers(events)
        .toDF("customer_id", "products", "txns", "total_spend")
        .limit(count)
    )
