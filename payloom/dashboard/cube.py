"""OLAP cube of KPIs and exact distinct customer counts over the dashboard dimensions."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payloom.dashboard.filters import DIMENSIONS
from payloom.functions.amounts import money_sum
from payloom.functions.text import is_non_empty
from payloom.functions.times import utc_month

ANY_VALUE = "*"

_CUBE_DIMENSIONS = ("event_month", *DIMENSIONS)


def dashboard_cube(events: DataFrame) -> DataFrame:
    """Cube event counts, amounts and distinct customers by month, source, type, status and currency.

    ``cube`` with a distinct count would shuffle 32 copies of every event, one per grouping set. Instead,
    counts and sums are rolled up from a small base aggregate, and customers are counted separately.
    """
    events_with_month = events.withColumn("event_month", utc_month("event_timestamp"))
    base_cells = events_with_month.groupBy(*_CUBE_DIMENSIONS).agg(
        F.count("*").alias("events"), F.sum("amount").alias("amount")
    )
    totals = base_cells.cube(*_CUBE_DIMENSIONS).agg(
        F.sum("events").alias("event_count"), money_sum().alias("total_amount")
    )

    dim_hashes = [
        F.when(F.isnotnull(dim), _hash_dimension(dim)).otherwise(0)
        for dim in _CUBE_DIMENSIONS
    ]
    cell_id = reduce(lambda acc, dim_hash: acc.bitwiseXOR(dim_hash), dim_hashes)
    has_unique_id = F.count("*").over(Window.partitionBy("cell")) == 1
    customer_count = F.when(has_unique_id, F.coalesce("customers", F.lit(0)))
    return (
        totals.withColumn("cell", cell_id)
        .join(_count_customers_per_cell(events_with_month), "cell", "left")
        .withColumn(
            "customer_count",
            customer_count.otherwise(F.raise_error("Two cells have the same number.")),
        )
        .withColumn("event_month", F.date_format("event_month", "yyyy-MM"))
        .drop("cell", "customers")
        .fillna(ANY_VALUE)
    )


def _count_customers_per_cell(events: DataFrame) -> DataFrame:
    """Count distinct customers per cube cell.

    Each customer has few base cells, so these are rolled up to distinct cell IDs within one partition.
    """
    customer_cells = (
        events.filter(is_non_empty("customer_id"))
        .select("customer_id", *_CUBE_DIMENSIONS)
        .distinct()
    )
    hashed_cells = customer_cells.repartition("customer_id").withColumns(
        {dim: _hash_dimension(dim) for dim in _CUBE_DIMENSIONS}
    )
    rollup_ids = [F.lit(0)]
    for dim in _CUBE_DIMENSIONS:
        rollup_ids += [cell_id.bitwiseXOR(F.col(dim)) for cell_id in rollup_ids]
    memberships = hashed_cells.groupBy("customer_id").agg(
        F.flatten(F.collect_list(F.array(*rollup_ids))).alias("cells")
    )
    cells = memberships.select(F.explode(F.array_distinct("cells")).alias("cell"))
    return cells.groupBy("cell").agg(F.count("*").alias("customers"))


def _hash_dimension(dim: str) -> Column:
    """Hash a dimension's name and value to 64 bits. A cell ID is the XOR of its grouping dimensions' hashes."""
    return F.xxhash64(F.lit(dim), dim)
