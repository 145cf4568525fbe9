"""Reports on duplicates and inconsistent IDs that distort metrics computed from the event history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payloom.functions.text import weighted_mode, is_non_empty, normalize_name
from payloom.functions.times import utc_date
from payloom.operators.latest import DEDUP_KEY, with_fallback_id
from payloom.operators.salting import with_group_totals
from payloom.workspace import materialize


def load_audit(events: DataFrame) -> DataFrame:
    """Count new payments and duplicate rows per load date and source system.

    Rows that are not new either repeat a payment from an earlier load date (``returning_payments``) or duplicate
    one within the same date (``repeated_rows``), as after a retry or rerun. The three counts sum to ``row_count``.
    ``late_rows`` counts events dated more than one day before their load date.
    """
    load_date = utc_date("loaded_at").alias("load_date")
    row_count = F.sum("rows")
    is_late = F.datediff(load_date, utc_date("event_timestamp")) > 1
    is_new = F.col("load_date") == F.min("load_date").over(
        Window.partitionBy(*DEDUP_KEY)
    )
    return (
        with_fallback_id(events)
        .groupBy(*DEDUP_KEY, load_date)
        .agg(F.count("*").alias("rows"), F.count_if(is_late).alias("late"))
        .withColumn("is_new", is_new)
        .groupBy("load_date", "source_system")
        .agg(
            row_count.alias("row_count"),
            F.count_if("is_new").alias("new_payments"),
            F.count_if(~F.col("is_new")).alias("returning_payments"),
            (row_count - F.count("*")).alias("repeated_rows"),
            F.sum("late").alias("late_rows"),
        )
    )


def customer_id_variants(events: DataFrame) -> DataFrame:
    """Find customer IDs that differ only in case or whitespace from the most frequent variant, ``usual_id``.

    Loads do not normalize IDs, so each variant appears in reports as a separate customer. Join the
    result to events to merge the variants.
    """
    counts = events.groupBy("customer_id").agg(F.count("*").alias("event_count"))
    variants = materialize(
        counts.withColumn("form", normalize_name("customer_id")).filter(
            is_non_empty("form")
        ),
        "ids",
    )
    id_mapping = with_group_totals(
        variants,
        ["form"],
        spread_by=["customer_id"],
        usual_id=weighted_mode("customer_id", "event_count"),
        merged_event_count=F.sum("event_count"),
    )
    return id_mapping.filter(F.col("customer_id") != F.col("usual_id")).drop("form")
