"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.text import is_non_empty, named
from payloom.schema import PAYMENT_KEY

# Sort keys that determine a payment's latest row in the event table and in feed records, respectively.
LOAD_ORDER = ("loaded_at", "event_id")
ARRIVAL_ORDER = ("landed_at", "row_id")

# Extends the payment key so that events without a source id are duplicates only if their event ids match.
DEDUP_KEY = (*PAYMENT_KEY, "own_id")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's row with the greatest ``order_by`` values, plus any ``aggregates`` over all its rows.

    This uses an aggregation rather than a ranking window to get map-side partial aggregation: even
    a key with a billion duplicates shuffles only one row per task.
    """
    values = F.struct(*(named(name) for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("winner"),
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return latest.select(*keys, "winner.*", *aggregates).select(
        *map(named, df.columns), *aggregates
    )


def current_payments(
    events: DataFrame, columns: Sequence[str], order_by: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return the payment key and ``columns`` of each payment's latest event, excluding events without a source id."""
    output_columns = list(dict.fromkeys([*PAYMENT_KEY, *columns]))
    with_source_id = events.filter(is_non_empty("source_event_id")).select(
        *dict.fromkeys([*output_columns, *order_by])
    )
    return latest_per_key(with_source_id, PAYMENT_KEY, order_by).select(*output_columns)


def with_fallback_id(events: DataFrame) -> DataFrame:
    """Add the ``own_id`` column of ``DEDUP_KEY``: the event id if the source id is missing, otherwise null."""
    return events.withColumn(
        "own_id", F.when(~is_non_empty("source_event_id"), F.col("event_id"))
    )


def deduplicate_payments(events: DataFrame) -> DataFrame:
    """Return each payment's latest event, with its row count before deduplication as ``copies``."""
    keyed = with_fallback_id(events.drop("copies"))
    return latest_per_key(keyed, DEDUP_KEY, LOAD_ORDER, copies=F.count("*")).drop(
        "own_id"
    )
