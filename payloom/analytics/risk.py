"""Payment risk checks: stale pending payments, retries, duplicate charges and customer velocity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.analytics.selections import completed, deduplicate_events
from payloom.functions.text import is_non_empty
from payloom.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    micros_to_units,
)
from payloom.operators.latest import current_payments
from payloom.operators.running import (
    HOT_KEY_MIN_ROWS,
    RunningAggregate,
    detect_hot_keys,
    with_running_aggregates,
)
from payloom.operators.trailing import TrailingSum, with_trailing_sums
from payloom.schema import PAYMENT_KEY


def stale_pending_payments(events: DataFrame, min_age_hours: int = 72) -> DataFrame:
    """Find payments with only pending events that started at least ``min_age_hours`` before the latest load."""
    keyed_events = events.filter(is_non_empty("source_event_id"))
    is_pending = F.col("status") == "pending"
    details = F.struct(
        "event_timestamp", "event_id", "customer_id", "amount", "currency"
    )
    first_pending = (
        keyed_events.filter(is_pending)
        .groupBy(*PAYMENT_KEY)
        .agg(F.min(details).alias("first"))
    )
    resolved_keys = keyed_events.filter(~is_pending).select(*PAYMENT_KEY).distinct()
    age_hours = micros_to_units(
        micros_between("event_timestamp", events.agg(F.max("loaded_at")).scalar()),
        MICROS_PER_HOUR,
    )
    return (
        first_pending.join(resolved_keys, list(PAYMENT_KEY), "anti")
        .select(
            *PAYMENT_KEY,
            "first.customer_id",
            "first.amount",
            "first.currency",
            "first.event_timestamp",
        )
        .withColumn("age_hours", age_hours)
        .filter(F.col("age_hours") >= min_age_hours)
    )


def failed_payment_retries(
    events: DataFrame, within_hours: int = 24, crowded_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Return each failed payment with the next matching completed payment within ``within_hours``, if any.

    Uses the latest record for each payment. Payments match on source, customer, counterparty, amount and
    currency. A running aggregate in reverse chronological order finds each failure's next success without
    joining every failure to every success.
    """
    match_keys = [
        "source_system",
        "customer_id",
        "counterparty_id",
        "counterparty_name",
        "amount",
        "currency",
    ]
    attempts = (
        current_payments(events, [*match_keys, "event_timestamp", "status"])
        .filter(
            is_non_empty("customer_id") & F.col("status").isin("failed", "completed")
        )
        .withColumn("succeeded", F.col("status") == "completed")
    )
    # Sort failures first on timestamp ties so that they only match strictly later successes.
    order_by = [F.desc("event_timestamp"), "succeeded", "source_event_id"]
    next_success = RunningAggregate(
        F.min,
        F.when(F.col("succeeded"), F.struct("event_timestamp", "source_event_id")),
    )
    hot_keys = detect_hot_keys(events, match_keys, crowded_rows)
    failures = with_running_aggregates(
        attempts, match_keys, order_by, {"next": next_success}, hot_keys
    ).filter("not succeeded")

    gap_micros = micros_between("event_timestamp", "next.event_timestamp")
    in_retry_window = gap_micros <= within_hours * MICROS_PER_HOUR
    return failures.select(
        *PAYMENT_KEY,
        "customer_id",
        "amount",
        "currency",
        F.when(in_retry_window, F.col("next.source_event_id")).alias(
            "retry_source_event_id"
        ),
        F.when(in_retry_window, micros_to_units(gap_micros, MICROS_PER_SECOND)).alias(
            "seconds_to_retry"
        ),
    )


def duplicate_charges(
    events: DataFrame, within_seconds: int = 120, crowded_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Find completed card payments that repeat the previous matching charge under a new id within ``within_seconds``.

    Uses the latest record for each payment, so a reloaded row is never flagged as its own duplicate.
    Charges match on customer, merchant, amount and currency.
    """
    match_keys = ["customer_id", "counterparty_name", "amount", "currency"]
    order_by = ["event_timestamp", "source_event_id"]
    card_events = events.filter(F.col("source_system") == "cards")
    charges = completed(
        current_payments(card_events, [*match_keys, "event_timestamp", "status"])
    ).filter(
        (F.col("amount") > 0)
        & is_non_empty("customer_id")
        & is_non_empty("counterparty_name")
    )
    hot_keys = detect_hot_keys(card_events, match_keys, crowded_rows)
    charges_with_previous = with_running_aggregates(
        charges,
        match_keys,
        order_by,
        {"previous": RunningAggregate(F.max, F.struct(*order_by))},
        hot_keys,
    )

    gap_micros = micros_between("previous.event_timestamp", "event_timestamp")
    return charges_with_previous.filter(
        gap_micros <= within_seconds * MICROS_PER_SECOND
    ).select(
        "source_event_id",
        *match_keys,
        "event_timestamp",
        F.col("previous.source_event_id").alias("previous_source_event_id"),
        micros_to_units(gap_micros, MICROS_PER_SECOND).alias("gap_seconds"),
    )


def customer_velocity(
    events: DataFrame, crowded_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Compute trailing 1-hour and 24-hour customer activity across all products at each deduplicated event.

    The windows include the current event and any with the same timestamp. ``amount_24h`` sums completed
    amounts in the current event's currency.
    """
    customer_events = events.filter(is_non_empty("customer_id"))
    deduplicated = deduplicate_events(
        customer_events,
        "customer_id",
        "event_timestamp",
        "status",
        "amount",
        "currency",
    )
    status = F.col("status")
    trailing_sums = {
        "events_1h": TrailingSum(F.lit(1), MICROS_PER_HOUR),
        "events_24h": TrailingSum(F.lit(1), MICROS_PER_DAY),
        "failed_24h": TrailingSum((status == "failed").cast("int"), MICROS_PER_DAY),
        "amount_24h": TrailingSum(
            F.when(status == "completed", F.col("amount")).otherwise(0),
            MICROS_PER_DAY,
            ("currency",),
        ),
    }
    hot_keys = detect_hot_keys(customer_events, ["customer_id"], crowded_rows)
    return (
        with_trailing_sums(
            deduplicated,
            "customer_id",
            "event_timestamp",
            "event_id",
            trailing_sums,
            hot_keys,
        )
        .select("event_id", "customer_id", "event_timestamp", *trailing_sums)
        .withColumn("amount_24h", F.col("amount_24h").cast("double"))
    )
