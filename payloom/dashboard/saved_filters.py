"""Apply multiple saved filters to the events in a single pass.

Each filter (or selection) is a row with the same fields as ``EventFilter``. Events are pre-aggregated into
*cells* by date, dimension values and amount bucket, so a filter matches either all of a cell's events or none.
Filters are resolved to the few dimension combinations in the data, then equi-joined to cells or events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.dashboard.filters import DIMENSIONS
from payloom.dashboard.panels import status_count_aggs
from payloom.functions.amounts import money_sum
from payloom.functions.arrays import array_literal, bisect_right
from payloom.functions.times import utc_date
from payloom.schema import MONEY
from payloom.workspace import materialize


def saved_filter_kpis(events: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute counts and volume for each row of ``filters`` in a single scan of the events."""
    cells = materialize(aggregate_to_cells(events, filters), "cells")
    kpis = (
        apply_selections(
            cells, match_combinations(cells, filters, "filter_id"), F.col("level")
        )
        .groupBy("filter_id")
        .agg(
            F.sum("events").alias("event_count"),
            *status_count_aggs(),
            money_sum().alias("volume"),
        )
    )
    all_filter_kpis = (
        filters.select("filter_id").join(kpis, "filter_id", "left").fillna(0)
    )
    return all_filter_kpis.withColumn(
        "unfiltered_count", events.agg(F.count("*")).scalar()
    )


def aggregate_to_cells(events: DataFrame, filters: DataFrame) -> DataFrame:
    """Aggregate event counts and amounts per cell. ``level`` is a representative amount from the cell's bucket."""
    grouped = events.groupBy(
        *DIMENSIONS,
        utc_date("event_timestamp").alias("event_date"),
        _amount_bucket(filters),
    )
    return grouped.agg(
        F.count("*").alias("events"),
        F.sum("amount").alias("amount"),
        F.min("amount").alias("level"),
    )


def match_combinations(cells: DataFrame, filters: DataFrame, id_col: str) -> DataFrame:
    """Materialize each filter's ``id_col`` and ``ranges`` with every dimension ``combination`` it matches.

    To allow an equi-join, each dimension of a combination is exploded into its own value and a null
    wildcard, and each filter is exploded into its allowed values.
    """
    combinations = cells.select(F.struct(*DIMENSIONS).alias("combination")).distinct()
    exploded_filters = filters
    for column, filter_col in DIMENSIONS.items():
        allowed_values = F.coalesce(
            F.array_distinct(F.array_compact(filter_col)), F.array(F.lit(None))
        )
        exploded_filters = exploded_filters.withColumn(
            filter_col, F.explode(allowed_values)
        )
        join_keys = F.array_distinct(F.array(F.col("combination")[column], F.lit(None)))
        combinations = combinations.withColumn(column, F.explode(join_keys))
    join_conditions = [
        F.col(column).eqNullSafe(F.col(filter_col))
        for column, filter_col in DIMENSIONS.items()
    ]
    ranges = F.struct(
        "date_from",
        F.coalesce("date_to", "date_from").alias("date_to"),
        "amount_min",
        "amount_max",
    )
    return materialize(
        combinations.join(exploded_filters, join_conditions).select(
            id_col, "combination", ranges.alias("ranges")
        ),
        "matches",
    )


def apply_selections(df: DataFrame, matches: DataFrame, amount: Column) -> DataFrame:
    """Return each row of ``df`` once per matching filter in ``matches``. ``df`` must have an ``event_date``."""
    in_date_range = _is_within_bounds(
        F.col("event_date"), "ranges.date_from", "ranges.date_to"
    )
    in_amount_range = _is_within_bounds(
        amount, "ranges.amount_min", "ranges.amount_max"
    )
    joined = df.join(
        matches,
        [F.struct(*DIMENSIONS) == F.col("combination"), in_date_range, in_amount_range],
    )
    return joined.drop("combination", "ranges")


def _is_within_bounds(value: Column, lower_col: str, upper_col: str) -> Column:
    """Check whether ``value`` is within two inclusive bounds, treating a null bound as unbounded."""
    return F.coalesce(value.between(F.col(lower_col), F.col(upper_col)), F.lit(True))


def _amount_bucket(filters: DataFrame) -> Column:
    """Return a bucket index shared by amounts that satisfy the same filter bounds.

    Each filter adds at most two bucket boundaries.
    """
    exclusive_max = F.col("amount_max") + F.lit(f"1e-{MONEY.scale}").cast(MONEY)
    boundaries = (
        filters.select(F.explode(F.array("amount_min", exclusive_max)).alias("start"))
        .dropna()
        .distinct()
    )
    sorted_boundaries = sorted(boundary for (boundary,) in boundaries.collect())
    boundary_array = array_literal(
        sorted_boundaries, boundaries.schema["start"].dataType.simpleString()
    )
    return bisect_right(boundary_array, F.col("amount"), len(sorted_boundaries)).alias(
        "band"
    )
