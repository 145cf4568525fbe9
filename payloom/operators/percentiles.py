"""Exact percentiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payloom.workspace import materialize

_BUCKET_BITS = 18


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    **aggregates: Column
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the integer column ``value_col`` for each (non-null) key.

    Spark's exact percentile holds a group's values in one task's memory. This builds a histogram instead and
    computes cumulative counts at two levels: within buckets of 2^18 consecutive values, and across the
    bucket totals. ``aggregates`` are additional aggregates over ``value_col`` and its ``frequency``.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))
    histogram = materialize(counts, "histogram").withColumn(
        "band", F.shiftright(value_col, _BUCKET_BITS)
    )

    window = Window.partitionBy(*keys)
    row_count = F.col("in_band")
    buckets = histogram.groupBy(*keys, "band").agg(F.sum("frequency").alias("in_band"))
    offsets = buckets.withColumns(
        {
            "below_band": F.sum(row_count).over(window.orderBy("band")) - row_count,
            "size": F.sum(row_count).over(window),
        }
    )
    rank_in_bucket = F.sum("frequency").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    ranked = histogram.join(offsets, [*keys, "band"]).withColumn(
        "reached", F.col("below_band") + rank_in_bucket
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("size") * percent, F.col(value_col))
        )

    output_aggs = {
        **{name: percentile(percent) for name, percent in percents.items()},
        **aggregates,
    }
    return ranked.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in output_aggs.items())
    )
