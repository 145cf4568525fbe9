"""Propensity of each customer to adopt a product they have not used yet."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.analytics.selections import filter_completed_customer_events
from payloom.functions.amounts import exact_sum
from payloom.functions.times import utc_date
from payloom.models.scorecard import Scorecard, Features, sigmoid
from payloom.schema import HOME_CURRENCY, PAYMENT_TYPES
from payloom.workspace import materialize


def next_product_propensity(
    events: DataFrame, cutoff: date, period_days: int = 30, train_periods: int = 2
) -> DataFrame:
    """Predict the probability of each customer adopting each unused product within ``period_days`` of ``cutoff``.

    The model is trained on the preceding ``train_periods`` periods, whose labels were all known by the
    cutoff. ``adopted`` holds the actual outcome and does not leak into ``propensity``.
    """
    candidates = materialize(
        openings(events, cutoff, period_days, train_periods), "openings"
    )
    features = _feature_columns()
    scorecard = Scorecard.fit(
        candidates.filter("asked_in < 0"), features, F.col("adopted"), shrinkage=40.0
    )
    propensity = sigmoid(scorecard.log_odds(features)).alias("propensity")
    return candidates.filter("asked_in = 0").select(
        "customer_id", "payment_type", "adopted", propensity
    )


def openings(
    events: DataFrame, cutoff: date, period_days: int, train_periods: int = 0
) -> DataFrame:
    """Pair each existing customer with each unused product, adding usage features and the ``adopted`` label.

    Periods are numbered from 0 at the cutoff. Features are computed as of the start of period 0 and each of
    the ``train_periods`` before it, in a single scan of the events. ``asked_in`` identifies the period.
    """
    day_offset = F.datediff(utc_date("event_timestamp"), F.lit(cutoff))
    period = F.col("period")
    as_of_period = F.col("asked_in")
    payment_count = F.col("payments")
    usage = (
        filter_completed_customer_events(events)
        .withColumn(
            "period",
            F.greatest(F.floor(day_offset / period_days), F.lit(-train_periods - 2)),
        )
        .groupBy("customer_id", "payment_type", period)
        .agg(
            F.count("*").alias("payments"),
            F.bool_or(F.col("currency") != HOME_CURRENCY).alias("abroad"),
            F.max(day_offset).alias("last_day"),
        )
    )

    is_prior = period < as_of_period
    customer_features = (
        usage.withColumn(
            "asked_in", F.explode(F.sequence(F.lit(-train_periods), F.lit(0)))
        )
        .groupBy("customer_id", as_of_period)
        .agg(
            exact_sum(F.when(is_prior, payment_count)).alias("payments"),
            exact_sum(F.when(period == as_of_period - 1, payment_count)).alias(
                "recent_payments"
            ),
            F.bool_or(is_prior & F.col("abroad")).alias("pays_abroad"),
            (
                as_of_period * period_days - F.max(F.when(is_prior, F.col("last_day")))
            ).alias("idle_days"),
            F.sort_array(F.collect_set(F.when(is_prior, F.col("payment_type")))).alias(
                "products_used"
            ),
            F.collect_set(F.when(period == as_of_period, F.col("payment_type"))).alias(
                "used_then"
            ),
        )
    )
    return (
        customer_features.filter(payment_count > 0)
        .withColumn(
            "payment_type",
            F.explode(F.array_except(F.lit(list(PAYMENT_TYPES)), "products_used")),
        )
        .withColumn("adopted", F.array_contains("used_then", F.col("payment_type")))
        .drop("used_then")
    )


def _feature_columns() -> Features:
    def log2_bucket(column: str) -> Column:
        return F.floor(F.log2(F.col(column) + 1))

    return {
        "product": F.col("payment_type"),
        "product_after": F.concat_ws(" ", "payment_type", "products_used"),
        "product_if_abroad": F.concat_ws(" ", "payment_type", "pays_abroad"),
        "activity": log2_bucket("payments"),
        "recent_activity": log2_bucket("recent_payments"),
        "idleness": log2_bucket("idle_days"),
    }
