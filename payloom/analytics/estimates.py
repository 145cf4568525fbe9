"""Approximate aggregations with bounded error, computed from mergeable, bounded-size sketches.

Distinct customers are counted with theta sketches. A sketch retains the 16,384 smallest id hashes,
so it is exact up to that cardinality and has a standard error of 0.8% above it. Results are
unaffected by row order or duplicates.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payloom.analytics.selections import (
    filter_completed_customer_events,
    deduplicate_events,
    with_counterparty,
)
from payloom.functions.times import utc_date, utc_month

ALL_PRODUCTS = "all"

_SKETCH_LG_NOM_ENTRIES = 14


def build_daily_customer_sketches(events: DataFrame) -> DataFrame:
    """Aggregate completed events into a count and a theta sketch of customer ids per product and day."""
    by_product_day = filter_completed_customer_events(events).groupBy(
        "payment_type", utc_date("event_timestamp").alias("event_date")
    )
    return by_product_day.agg(
        F.count("*").alias("txn_count"),
        F.theta_sketch_agg("customer_id", _SKETCH_LG_NOM_ENTRIES).alias("sketch"),
    )


def estimate_active_customers(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate active customers per product and for ``all`` over an inclusive date range, using only daily sketches."""
    sketches_in_range = sketches.filter(
        F.col("event_date").between(start_date, end_date)
    ).withColumn("payment_type", _explode_product_rollup())
    return sketches_in_range.groupBy("payment_type").agg(
        _estimate_distinct_count(_union_sketches(F.col("sketch"))).alias("customers")
    )


def active_customers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate active customers over trailing windows of ``window_days`` days ending on each date in ``sketches``."""
    group_keys = ["payment_type", "event_date"]
    days_back = F.col("days_back")
    daily = (
        sketches.withColumn("payment_type", _explode_product_rollup())
        .groupBy(*group_keys)
        .agg(
            F.sum("txn_count").alias("txn_count"),
            _union_sketches(F.col("sketch")).alias("sketch"),
        )
    )
    exploded = daily.withColumn(
        "days_back", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
    )
    return (
        exploded.withColumn("event_date", F.date_add("event_date", days_back))
        .groupBy(*group_keys)
        .agg(
            F.sum(F.when(days_back == 0, F.col("txn_count"))).alias("txn_count"),
            *(
                _estimate_distinct_count(
                    _union_sketches(F.when(days_back < days, F.col("sketch")))
                ).alias(f"customers_{days}d")
                for days in window_days
            ),
        )
        .filter(F.isnotnull("txn_count"))
    )


def estimate_product_overlap(events: DataFrame) -> DataFrame:
    """Estimate how many customers used either product and how many used both, per month and product pair."""
    by_month_product = filter_completed_customer_events(events).groupBy(
        utc_month("event_timestamp").alias("event_month"), "payment_type"
    )
    sketches = by_month_product.agg(
        F.theta_sketch_agg("customer_id", _SKETCH_LG_NOM_ENTRIES)
    )
    left, right = (sketches.toDF("event_month", f"type_{side}", side) for side in "ab")
    union_count = _estimate_distinct_count(
        F.theta_union("a", "b", _SKETCH_LG_NOM_ENTRIES)
    )
    return (
        left.join(right, "event_month")
        .filter(F.col("type_a") < F.col("type_b"))
        .select(
            "event_month",
            "type_a",
            "type_b",
            union_count.alias("customers_either"),
            F.least(
                _estimate_distinct_count(F.theta_intersection("a", "b")), union_count
            ).alias("customers_both"),
        )
    )


def estimate_amount_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate amount ``percentiles`` per product and currency, with a relative rank error of at most 1/``accuracy``."""
    quantiles = F.percentile_approx(
        F.col("amount").cast("double"),
        [percentile / 100 for percentile in percentiles],
        accuracy,
    )
    return events.groupBy("payment_type", "currency").agg(
        F.count("*").alias("txn_count"),
        *(
            quantiles[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )


def find_frequent_counterparties(
    events: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find counterparties with at least ``min_share`` of a product's payments, returning none below half that share.

    Each task shuffles one frequent-items sketch per product, regardless of counterparty cardinality.
    The sketch is sized to keep count errors within ``min_share`` / 20 of the product's payments.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(100 / min_share)
    frequent_items = F.call_function(
        "approx_top_k", F.col("counterparty"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        with_counterparty(events)
        .groupBy("payment_type")
        .agg(frequent_items.alias("frequent"), F.count("*").alias("type_count"))
        .select(
            "payment_type",
            F.inline("frequent").alias("counterparty", "estimated_count"),
            "type_count",
        )
        .filter(F.col("estimated_count") >= F.col("type_count") * (0.75 * min_share))
    )


def stratified_sample(
    events: DataFrame, per_stratum: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_stratum`` deduplicated events per source, status and currency, with sampling weights.

    Rows with the smallest hashes of seed and event id are selected, so the sample is independent of row
    order. Each task shuffles only its local top candidates, provided that ``per_stratum`` does not exceed
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    stratum_keys = ["source_system", "status", "currency"]
    deduplicated = deduplicate_events(
        events, *stratum_keys, "customer_id", "amount", "event_timestamp"
    )
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        F.xxhash64(F.lit(seed), "event_id"), "event_id"
    )
    sampled = deduplicated.withColumn(
        "place", F.row_number().over(sample_window)
    ).filter(F.col("place") <= per_stratum)
    stratum_sizes = deduplicated.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return sampled.join(stratum_sizes, stratum_keys).select(
        *deduplicated.columns, "stratum_size", weight.alias("weight")
    )


def _explode_product_rollup() -> Column:
    return F.explode(F.array("payment_type", F.lit(ALL_PRODUCTS)))


def _union_sketches(sketch: Column) -> Column:
    return F.theta_union_agg(sketch, _SKETCH_LG_NOM_ENTRIES)


def _estimate_distinct_count(sketch: Column) -> Column:
    return F.theta_sketch_estimate(sketch)
