"""Exact per-row sums over a trailing time window, computed in linear time."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payloom.operators.running import RunningAggregate, with_running_aggregates
from payloom.workspace import materialize


@dataclass(frozen=True)
class TrailingSum:
    """The sum of a non-null integer or decimal ``value`` over the last ``length`` microseconds.

    ``within`` lists additional columns to partition the window by.
    """

    value: Column
    length: int
    within: tuple[str, ...] = ()


def with_trailing_sums(
    df: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    sums: Mapping[str, TrailingSum],
    crowded: Column | None,
) -> DataFrame:
    """Add ``sums`` per ``key`` over the window ``(t - length, t]``, where ``t`` is the row's timestamp.

    ``crowded`` is the hot-key predicate from :func:`payloom.operators.running.detect_hot_keys` for ``key``.
    """
    if crowded is None:
        return _sum_by_prefix_difference(df, key, time_col, sums)
    df = materialize(df, "unsliced")
    hot_key_sums = _sum_by_sweep_line(df.filter(crowded), key, time_col, id_col, sums)
    return _sum_by_prefix_difference(
        df.filter(~crowded), key, time_col, sums
    ).unionByName(hot_key_sums)


def _sum_by_prefix_difference(
    df: DataFrame, key: str, time_col: str, sums: Mapping[str, TrailingSum]
) -> DataFrame:
    """Subtract two cumulative sums. A sliding window would re-aggregate its entire frame for every row."""

    def trailing_sum(spec: TrailingSum) -> Column:
        window = Window.partitionBy(key, *spec.within).orderBy("at")
        cumulative = F.sum(spec.value).over(
            window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        )
        expired = F.sum(spec.value).over(
            window.rangeBetween(Window.unboundedPreceding, -spec.length)
        )
        return cumulative - F.coalesce(expired, F.lit(0))

    with_micros = df.withColumn("at", F.unix_micros(time_col))
    return with_micros.withColumns(
        {name: trailing_sum(spec) for name, spec in sums.items()}
    ).drop("at")


def _sum_by_sweep_line(
    df: DataFrame, key: str, time_col: str, id_col: str, sums: Mapping[str, TrailingSum]
) -> DataFrame:
    """Compute trailing sums from deltas that add each value at its timestamp and subtract it ``length`` later.

    The running total of the deltas at a row's timestamp is its trailing sum, and running totals can be split
    across partitions. The original row is carried in a query marker that sorts after all deltas at its timestamp.
    """
    keys = list(
        dict.fromkeys(
            [key, *(column for spec in sums.values() for column in spec.within)]
        )
    )
    micros = F.unix_micros(time_col)
    row = F.struct(*(name for name in df.columns if name not in keys))
    zero = F.lit(0)

    def marker(timestamp: Column, deltas: Mapping[str, Column]) -> Column:
        is_query = F.lit(not deltas)
        return F.struct(
            timestamp.alias("at"),
            is_query.alias("is_reading"),
            F.when(is_query, row).alias("row"),
            *(deltas.get(name, zero).alias(name) for name in sums),
        )

    arrival = marker(micros, {name: spec.value for name, spec in sums.items()})
    expiries = [
        marker(
            micros + length,
            {name: -spec.value for name, spec in sums.items() if spec.length == length},
        )
        for length in sorted({spec.length for spec in sums.values()})
    ]
    markers = df.select(
        *keys,
        F.hash(id_col).alias("tie"),
        F.inline(F.array(arrival, *expiries, marker(micros, {}))),
    )
    aggregates = {
        name: RunningAggregate(F.sum, F.col(name), spec.within)
        for name, spec in sums.items()
    }
    scanned = with_running_aggregates(
        markers, [key], ["at", "is_reading", "tie"], aggregates, crowded=F.lit(True)
    )
    return scanned.filter("is_reading").select(*keys, "row.*", *sums)
