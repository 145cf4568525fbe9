"""Projections and unions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    Catalyst's predicate pushdown inlines projected expressions into filters, so a parsed amount
    would be parsed again by every rule that references it. Generator expressions are never inlined,
    and a single-row generator has negligible overhead. Each column also gets its own method in the
    generated code, which keeps methods well below the JVM's size limit for JIT compilation.
    """
    for name, column in columns.items():
        rows = rows.withColumn(name, F.explode(F.array(column)))
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
