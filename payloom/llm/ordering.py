"""Globally ordered prefix sums and lead values without an unpartitioned window.

Keys are range-partitioned into slices with roughly equal row counts. A narrow first pass collects one row
per slice, holding its minimum key and totals. The full rows are then shuffled once, by slice.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from payloom.functions.arrays import array_literal, bisect_right
from payloom.session import shuffle_partitions


@dataclass(frozen=True)
class _Slices:
    count: int
    first_keys: Column
    totals: dict[str, list[int]]

    @classmethod
    def of(cls, rows: DataFrame, **weights: Column) -> "_Slices":
        weights_df = rows.select(
            "key", *(weight.alias(name) for name, weight in weights.items())
        )
        partitioned_df = weights_df.repartitionByRange(
            shuffle_partitions(rows.sparkSession), "key"
        )
        slice_stats_df = partitioned_df.groupBy(
            F.spark_partition_id().alias("slice")
        ).agg(
            F.to_json(F.min("key")).alias("first_key"),
            *(F.sum(name).alias(name) for name in weights),
        )
        slice_stats = sorted(slice_stats_df.collect())
        first_keys_json = f"[{','.join(row.first_key for row in slice_stats)}]"
        first_keys = F.from_json(
            F.lit(first_keys_json), ArrayType(rows.schema["key"].dataType)
        )
        return cls(
            max(len(slice_stats), 1),
            first_keys,
            {name: [row[name] for row in slice_stats] for name in weights},
        )

    def number(self) -> Column:
        """Return the index of the slice that contains ``key``."""
        return bisect_right(self.first_keys, F.col("key"), self.count) - 1


def with_prefix_sums(
    rows: DataFrame, **weights: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum for each of the non-null ``weights``, and also return their grand totals.

    ``rows`` is ordered by its struct column ``key``, and must be deterministic because it is read more than once.
    The result is sorted by ascending key, both across and within partitions.
    """
    slices = _Slices.of(rows, **weights)
    running_window = (
        Window.partitionBy("slice")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def prefix_sum(name: str) -> Column:
        slice_offset = F.get(
            array_literal(list(accumulate(slices.totals[name], initial=0)), "long"),
            "slice",
        )
        return slice_offset + F.sum(weights[name]).over(running_window) - weights[name]

    partitioned_df = rows.withColumn("slice", slices.number()).repartitionById(
        slices.count, "slice"
    )
    prefix_sums_df = partitioned_df.withColumns(
        {name: prefix_sum(name) for name in weights}
    ).drop("slice")
    return prefix_sums_df, {name: sum(totals) for name, totals in slices.totals.items()}


def with_next_values(rows: DataFrame, **values: Column) -> DataFrame:
    """Add ``values`` and their lead values by ``key`` as ``next_<name>``. The last row wraps around to the first.

    ``values`` are evaluated once per row, after the shuffle. The first row of each slice is temporarily copied
    to the end of the previous slice (``visitor`` = 1) so that ``lead`` works across slice boundaries.
    """
    slices = _Slices.of(rows)
    source_slice = F.col("home")
    is_slice_start = F.col("key") == F.get(slices.first_keys, source_slice)
    partitioned_df = (
        rows.withColumn("home", slices.number())
        .withColumn(
            "visitor",
            F.explode(F.when(is_slice_start, F.lit([0, 1])).otherwise(F.lit([0]))),
        )
        .withColumn(
            "slice", F.pmod(source_slice - F.col("visitor"), F.lit(slices.count))
        )
        .repartitionById(slices.count, "slice")
        .sortWithinPartitions("slice", "visitor", "key")
    )
    slice_window = Window.partitionBy("slice").orderBy("visitor", "key")
    lead_columns = {f"next_{name}": F.lead(name).over(slice_window) for name in values}
    paired_df = partitioned_df.withColumns(values).withColumns(lead_columns)
    return paired_df.filter(F.col("visitor") == 0).drop("home", "visitor", "slice")
