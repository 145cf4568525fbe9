"""Salted joins that distribute skewed keys across many tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    num_salts: int = 1024,
    **aggregates: Column
) -> DataFrame:
    """Add ``aggregates`` per (non-null) key to each row, without shuffling all of a key's rows to one task.

    This is a skew-safe alternative to ``agg.over(Window.partitionBy(*keys))``. Rows are salted by ``spread_by``,
    and a key's aggregates are replicated only to the salts present in its rows, so the cost of a small key
    is bounded by its row count. ``df`` is read twice.
    """
    salted = _with_salt(df, spread_by, num_salts)
    per_key = salted.groupBy(*keys).agg(
        F.collect_set("salt").alias("salt"),
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return salted.join(
        per_key.withColumn("salt", F.explode("salt")), [*keys, "salt"]
    ).drop("salt")


def salted_join(
    df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    num_salts: int = 256,
) -> DataFrame:
    """Inner join ``df`` with the much smaller ``small_df``, which is replicated once per salt."""
    replicated = small_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return (
        _with_salt(df, spread_by, num_salts)
        .join(replicated, [*keys, "salt"])
        .drop("salt")
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    num_salts: int = 1024,
) -> DataFrame:
    """Salt ``df`` and join it with a ``lookup_df`` of any size that has few rows per key.

    Each lookup row is replicated only to the salts present for its key. ``df`` is read twice.
    """
    salted = _with_salt(df, spread_by, num_salts)
    salts_per_key = salted.groupBy(*keys).agg(F.collect_set("salt").alias("salt"))
    replicated = lookup_df.join(salts_per_key, list(keys)).withColumn(
        "salt", F.explode("salt")
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def _with_salt(df: DataFrame, spread_by: Sequence[str], num_salts: int) -> DataFrame:
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)).cast("int")
    )
