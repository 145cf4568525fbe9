"""Publish the full dashboard for the unfiltered data and every saved filter, in three scans of the events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payloom.analytics.selections import completed
from payloom.dashboard import explorer, panels
from payloom.dashboard.saved_filters import (
    apply_selections,
    match_combinations,
    aggregate_to_cells,
)
from payloom.functions.amounts import exact_sum
from payloom.functions.text import named
from payloom.operators.projection import union_all
from payloom.sinks.output import store
from payloom.sources import files
from payloom.workspace import materialize, run_concurrently, working_tables

ALL_DATA = "all"


def publish(
    events: DataFrame,
    filters: DataFrame,
    output_dir: str,
    columns: Sequence[str] = explorer.PREVIEW_COLUMNS,
) -> DataFrame:
    """Write ``panels``, ``top_customers`` and a ``preview`` of ``columns`` for each filter.

    ``selection`` holds the ``filter_id``, or ``all`` for unfiltered data. Return all outputs in a common
    schema: ``selection``, ``panel``, ``position`` (0 for metrics, 1-based for rankings), ``label`` and ``value``.
    """
    spark = events.sparkSession
    serving_view = explorer.build_serving_view(events)
    saved_selections = filters.withColumn(
        "selection", F.col("filter_id").cast("string")
    )
    selections = union_all(
        [saved_selections, spark.range(1).select(F.lit(ALL_DATA).alias("selection"))]
    )
    with working_tables():
        cells = materialize(aggregate_to_cells(events, filters), "cells")
        matches = match_combinations(cells, selections, "selection")
        activity = apply_selections(cells, matches, F.col("level"))
        totals = selections.select(
            "selection",
            cells.agg(exact_sum("events")).scalar().alias("unfiltered_events"),
        )
        metrics, customers, preview = run_concurrently(
            spark,
            lambda: store(
                panels.compute_panel_metrics(activity, totals, by=["selection"]),
                files.join(output_dir, "panels"),
            ),
            lambda: store(
                _get_top_customers(serving_view, matches),
                files.join(output_dir, "top_customers"),
            ),
            lambda: materialize(
                _get_earliest_events(
                    serving_view, matches, activity, [*columns, "event_id", "amt"]
                ),
                "preview",
            ),
        )
        store(
            preview.select("selection", "position", *map(named, columns)),
            files.join(output_dir, "preview"),
        )

        customer_panels = {
            "top_products": "products",
            "top_txns": "txns",
            "top_spend": "total_spend",
        }
        panel_dfs = [
            _to_panel_rows(customers, F.lit(panel), "customer_id", value_col)
            for panel, value_col in customer_panels.items()
        ]
        panel_dfs.append(_to_panel_rows(preview, F.lit("preview"), "event_id", "amt"))
        panel_dfs.append(
            _to_panel_rows(
                metrics.withColumn("position", F.lit(0)),
                F.col("panel"),
                "label",
                "value",
            )
        )
        return store(union_all(panel_dfs), files.join(output_dir, "overview"))


def _get_top_customers(events: DataFrame, matches: DataFrame) -> DataFrame:
    by_customer = apply_selections(completed(events), matches, F.col("amount")).groupBy(
        "selection", "customer_id"
    )
    spending = by_customer.agg(
        F.size(F.collect_set("payment_type")).alias("products"),
        F.count("*").alias("txns"),
        F.sum("amount").alias("total_spend"),
    )
    return _top_n_per_selection(
        spending.filter("products > 1"),
        panels.TOP_CUSTOMERS,
        F.desc("total_spend"),
        "customer_id",
    )


def _get_earliest_events(
    events: DataFrame, matches: DataFrame, activity: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the earliest events per selection, using cumulative daily counts to limit the dates ranked."""
    daily_counts = activity.groupBy("selection", "event_date").agg(
        F.sum("events").alias("events")
    )
    prior_count = F.sum("events").over(
        Window.partitionBy("selection").orderBy("event_date")
    ) - F.col("events")
    preview_dates = daily_counts.withColumn("before", prior_count).filter(
        F.col("before") < explorer.PREVIEW_ROWS
    )
    cutoff_dates = preview_dates.groupBy("selection").agg(
        F.max("event_date").alias("last_day")
    )
    narrowed_ranges = F.col("ranges").withField("date_to", F.col("last_day"))
    narrowed_matches = (
        matches.join(cutoff_dates, "selection")
        .withColumn("ranges", narrowed_ranges)
        .drop("last_day")
    )
    candidates = apply_selections(
        events, materialize(narrowed_matches, "matches"), F.col("amount")
    )
    ranked = _top_n_per_selection(
        candidates, explorer.PREVIEW_ROWS, "event_timestamp", "event_id"
    )
    return ranked.select("selection", "position", *map(named, dict.fromkeys(columns)))


def _top_n_per_selection(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows per selection. Spark applies a partial window group limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy("selection").orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def _to_panel_rows(
    df: DataFrame, panel: Column, label_col: str, value_col: str
) -> DataFrame:
    value = F.col(value_col).cast("double").alias("value")
    return df.select(
        "selection",
        panel.alias("panel"),
        "position",
        F.col(label_col).alias("label"),
        value,
    )
