"""Per-key prefix scans that stay parallel under data skew.

A window sorts all rows of a key in one task. That is the best plan for ordinary keys, so they still
use it. The rows of *hot* keys are instead range-partitioned into evenly sized slices. Each slice is
scanned independently, starting from a seed row that holds the aggregate of all preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payloom.operators.projection import union_all
from payloom.session import shuffle_partitions
from payloom.workspace import materialize

HOT_KEY_MIN_ROWS = 100_000

_SAMPLES_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 10_000


class RunningAggregate(NamedTuple):
    """A running ``fold`` (``F.sum``, ``F.min`` or ``F.max``) of ``value``, further partitioned by ``within``."""

    fold: Callable[[str], Column]
    value: Column
    within: tuple[str, ...] = ()


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_MIN_ROWS
) -> Column | None:
    """Return a predicate matching keys with roughly ``min_rows`` rows or more, or None if there are none.

    The result only routes rows between two exact algorithms, so a small sample of the key columns is enough,
    and ``df`` may be any cheaper superset of the rows to be scanned. At most the 10,000 largest keys
    are matched; any key beyond that limit holds less than 1/10,000 of the rows.
    """
    key_hash = F.xxhash64(*keys)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    sample_counts = (
        df.select(*keys).sample(fraction, seed=0).groupBy(key_hash.alias("key")).count()
    )
    hot_keys = (
        sample_counts.filter(F.col("count") >= fraction * min_rows)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return key_hash.isin([row.key for row in hot_keys]) if hot_keys else None


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    crowded: Column | None,
) -> DataFrame:
    """Add each of ``aggregates`` over all preceding rows of the same key; null for a key's first row.

    ``order_by`` should be unique within a key, so that rows with the same timestamp can be split across slices.
    ``crowded`` is the hot-key predicate from :func:`detect_hot_keys`.
    """
    values = df.withColumns({name: agg.value for name, agg in aggregates.items()})
    if crowded is None:
        return _prefix_scan(values, keys, order_by, aggregates)

    # Range boundaries are resampled for each query; materialize so that all uses below see the same slices.
    partitioned = values.filter(crowded).repartitionByRange(
        shuffle_partitions(df.sparkSession), *keys, *order_by
    )
    sliced = materialize(
        partitioned.withColumn("slice", F.spark_partition_id()), "slices"
    )
    groupings = dict.fromkeys(agg.within for agg in aggregates.values())
    seeds = [
        _compute_slice_offsets(sliced, keys, within, aggregates) for within in groupings
    ]
    combined = union_all([values.filter(~crowded), sliced, *seeds])
    scanned = _prefix_scan(
        combined, [*keys, "slice"], [F.asc_nulls_last("is_seed"), *order_by], aggregates
    )
    return scanned.filter(F.isnull("is_seed")).drop("slice", "is_seed")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number in ``order_by`` order, avoiding the single partition of a global ``row_number``."""
    position_columns = {
        "slice": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    sliced = materialize(
        df.orderBy(*order_by).withColumns(position_columns), "positions"
    )
    slice_stats = sorted(
        sliced.groupBy("slice").agg(F.min(output_col), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in slice_stats), initial=1)
    offsets = {
        slice_id: start - min_id
        for (slice_id, min_id, _), start in zip(slice_stats, starts)
    }
    offset_array = F.lit(
        [offsets.get(slice_id, 0) for slice_id in range(max(offsets, default=0) + 1)]
    )
    return sliced.withColumn(
        output_col, F.col(output_col) + F.get(offset_array, "slice")
    ).drop("slice")


def _compute_slice_offsets(
    sliced: DataFrame,
    keys: Sequence[str],
    within: tuple[str, ...],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    matching_aggs = {
        name: agg for name, agg in aggregates.items() if agg.within == within
    }
    totals = [agg.fold(name).alias(name) for name, agg in matching_aggs.items()]
    per_slice = sliced.groupBy(*keys, *within, "slice").agg(*totals)
    return _prefix_scan(per_slice, keys, ["slice"], matching_aggs).withColumn(
        "is_seed", F.lit(True)
    )


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    def aggregate_preceding_rows(name: str, agg: RunningAggregate) -> Column:
        window = Window.partitionBy(*keys, *agg.within).orderBy(*order_by)
        return agg.fold(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return df.withColumns(
        {name: aggregate_preceding_rows(name, agg) for name, agg in aggregates.items()}
    )
