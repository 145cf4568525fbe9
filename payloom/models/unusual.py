"""Anomaly scoring of payments against each customer's own history.

The four score components are measured as surprisal (negative log probability), so they can be
summed. For time of day, currency and counterparty, the probability is the share of the customer's
payments with an equally rare or rarer value. This avoids flagging customers who routinely pay new
counterparties or who have very little history.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payloom.functions.text import counterparty_label, is_non_empty, normalize_name
from payloom.functions.times import utc_hour_of_day
from payloom.operators.latest import deduplicate_payments
from payloom.operators.running import with_global_row_number
from payloom.schema import PAYMENT_KEY
from payloom.workspace import materialize, materialize_result, release, run_concurrently

_PAYMENT_COLUMNS = (
    "event_id",
    "customer_id",
    "payment_type",
    "counterparty",
    "amount",
    "currency",
    "event_timestamp",
    "status",
)
_PROFILE_KEYS = ["customer_id", "payment_type", "currency", "part_of_day"]
_REASONS = ("amount", "time", "currency", "counterparty")

_HOURS_PER_TIME_BUCKET = 4

# Weight of the population prior on amounts, in payments. Smooths the estimates for short histories.
_PRIOR_PSEUDOCOUNT = 3
# Variance floor for the log amount, so that a small change to a fixed bill is not flagged.
_MIN_VARIANCE = 0.05
# Degrees of freedom of the Student's t-distribution used to model log amounts.
_TAIL = 8


def score_payments(events: DataFrame, review_from: float = 8.0) -> DataFrame:
    """Return each payment with its four surprisals, their sum as ``score``, and ``review_rank`` (1 = most anomalous).

    ``main_reason`` names the largest component, and ``needs_review`` flags scores of at least ``review_from``.
    Payments are deduplicated to their latest row, so that reloading an anomaly does not make it look normal.
    """
    labelled = events.filter(is_non_empty("customer_id")).withColumn(
        "counterparty", counterparty_label()
    )
    payments = materialize(
        deduplicate_payments(
            labelled.select(*_PAYMENT_COLUMNS, *PAYMENT_KEY, "loaded_at")
        ).select(
            *_PAYMENT_COLUMNS,
            F.log1p(F.abs("amount")).alias("size"),
            F.floor(utc_hour_of_day("event_timestamp") / _HOURS_PER_TIME_BUCKET).alias(
                "part_of_day"
            ),
            normalize_name("counterparty").alias("payee"),
        ),
        "payments",
    )
    # Materialize the inputs so the joins below use plain shuffles, whose skewed partitions AQE can split.
    profiles, payees = run_concurrently(
        events.sparkSession,
        lambda: materialize_result(
            partial(_build_customer_profiles, payments), "habits"
        ),
        lambda: materialize_result(
            partial(_compute_payee_surprisal, payments), "payees"
        ),
    )

    surprisal_columns = [f"{reason}_surprise" for reason in _REASONS]
    largest = F.greatest(
        *(
            F.struct(F.col(f"{r}_surprise").alias("by"), F.lit(r).alias("reason"))
            for r in _REASONS
        )
    )
    scored = (
        payments.join(profiles, _PROFILE_KEYS)
        .join(payees, ["customer_id", "payee"], "left")
        .fillna({"counterparty_surprise": 0.0})
        .withColumn("amount_surprise", _amount_surprisal())
        .select(
            *_PAYMENT_COLUMNS,
            *surprisal_columns,
            sum(map(F.col, surprisal_columns)).alias("score"),
        )
    )
    ranked = with_global_row_number(
        scored, [F.desc("score"), "event_id"], "review_rank"
    )
    release(payments, profiles, payees)
    return ranked.withColumns(
        {
            "main_reason": F.when(F.col("score") > 0, largest["reason"]),
            "needs_review": F.col("score") >= review_from,
        }
    )


def _build_customer_profiles(payments: DataFrame) -> DataFrame:
    """Compute time and currency surprisal and log-amount sums for each customer, product, currency and time bucket."""
    log_amount = F.col("size")
    aggs = [
        F.count("*").alias("payments"),
        F.sum(log_amount).alias("sizes"),
        F.sum(log_amount * log_amount).alias("squares"),
    ]
    priors = payments.groupBy("payment_type", "currency").agg(
        F.avg(log_amount).alias("common_size"),
        F.avg(log_amount * log_amount).alias("common_square"),
    )
    amount_window = Window.partitionBy("customer_id", "payment_type", "currency")
    stats = (
        payments.groupBy(*_PROFILE_KEYS)
        .agg(*aggs)
        .join(materialize(priors, "everyone"), ["payment_type", "currency"])
    )
    with_frequencies = stats.repartition("customer_id").withColumns(
        {
            "at_this_time": F.sum("payments").over(
                Window.partitionBy("customer_id", "part_of_day")
            ),
            "in_this_currency": F.sum("payments").over(
                Window.partitionBy("customer_id", "currency")
            ),
        }
    )
    return with_frequencies.select(
        *_PROFILE_KEYS,
        _frequency_surprisal("at_this_time").alias("time_surprise"),
        _frequency_surprisal("in_this_currency").alias("currency_surprise"),
        (F.sum("payments").over(amount_window) + _PRIOR_PSEUDOCOUNT).alias("weight"),
        (
            F.sum("sizes").over(amount_window)
            + F.col("common_size") * _PRIOR_PSEUDOCOUNT
        ).alias("sizes"),
        (
            F.sum("squares").over(amount_window)
            + F.col("common_square") * _PRIOR_PSEUDOCOUNT
        ).alias("squares"),
    )


def _compute_payee_surprisal(payments: DataFrame) -> DataFrame:
    """Compute surprisal per customer and payee. Payees are unbounded, so window over their few distinct counts."""
    counts = (
        payments.filter(is_non_empty("payee"))
        .groupBy("customer_id", "payee")
        .agg(F.count("*").alias("visits"))
    )
    histogram = counts.groupBy("customer_id", "visits").agg(
        F.sum("visits").alias("payments")
    )
    surprisals = histogram.select(
        "customer_id",
        "visits",
        _frequency_surprisal("visits").alias("counterparty_surprise"),
    )
    return counts.join(
        materialize(surprisals, "levels"), ["customer_id", "visits"]
    ).drop("visits")


def _frequency_surprisal(frequency_col: str) -> Column:
    window = Window.partitionBy("customer_id")
    return F.log(
        F.sum("payments").over(window)
        / F.sum("payments").over(window.orderBy(frequency_col))
    )


def _amount_surprisal() -> Column:
    """Return leave-one-out log-amount surprisal within the customer, product and currency; zero below the mean."""
    log_amount = F.col("size")
    other_count = F.col("weight") - 1
    mean = (F.col("sizes") - log_amount) / other_count
    variance = F.greatest(
        (F.col("squares") - log_amount * log_amount) / other_count - mean * mean,
        F.lit(_MIN_VARIANCE),
    )
    excess = F.greatest(log_amount - mean, F.lit(0.0))
    return F.log1p(excess * excess / variance / _TAIL) * ((_TAIL + 1) / 2)
