"""Dashboard queries over the event history in a data directory."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.dashboard import cube, explorer, panels, publishing, saved_filters
from payloom.dashboard.filters import EventFilter
from payloom.schema import STORED_EVENT
from payloom.sinks import exports
from payloom.sinks.output import store
from payloom.sources.tables import read_events, read_history, read_table, table_path
from payloom.workspace import output_path

# Default filters, used when the caller does not provide one.
DEFAULT_SELECTION = EventFilter(
    source_systems=("cards", "transfers"),
    currencies=("SAR", "USD"),
    date_from=date(2025, 4, 5),
    date_to=date(2025, 5, 20),
    amount_min=Decimal(5),
    amount_max=Decimal(2000),
)
DEFAULT_EXPORT = replace(
    DEFAULT_SELECTION,
    source_systems=None,
    payment_types=("card_transaction", "transfer"),
    statuses=("completed", "failed"),
)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, selection: EventFilter = DEFAULT_SELECTION
) -> DataFrame:
    """Compute the KPIs and data for all four charts from the filtered events."""
    return panels.refresh(read_history(spark, data_dir), selection)


def kpi_summary(
    spark: SparkSession, data_dir: str, selection: EventFilter = DEFAULT_SELECTION
) -> DataFrame:
    """Return one row of KPIs for the filtered events, plus the unfiltered event count."""
    unfiltered_count = read_history(spark, data_dir).agg(F.count("*")).scalar()
    return panels.kpi_summary(_load_activity(spark, data_dir, selection)).withColumn(
        "unfiltered_events", unfiltered_count
    )


def volume_by_type(
    spark: SparkSession, data_dir: str, selection: EventFilter = DEFAULT_SELECTION
) -> DataFrame:
    """Return the total amount per payment type for the filtered events, smallest first."""
    return panels.volume_by_type(_load_activity(spark, data_dir, selection)).orderBy(
        "amt", "payment_type"
    )


def daily_txn_count(
    spark: SparkSession, data_dir: str, selection: EventFilter = DEFAULT_SELECTION
) -> DataFrame:
    """Count the filtered events per day, ordered by date."""
    return panels.daily_txn_count(_load_activity(spark, data_dir, selection)).orderBy(
        "event_date"
    )


def status_distribution(
    spark: SparkSession, data_dir: str, selection: EventFilter = DEFAULT_SELECTION
) -> DataFrame:
    """Count the filtered events per status, most frequent first."""
    return panels.status_distribution(
        _load_activity(spark, data_dir, selection)
    ).orderBy(F.desc("txn_count"), "status")


def filtered_failure_rate(
    spark: SparkSession, data_dir: str, selection: EventFilter = DEFAULT_SELECTION
) -> DataFrame:
    """Return the failure rate per source for the filtered events."""
    return panels.failure_rate(_load_activity(spark, data_dir, selection)).orderBy(
        "source_system"
    )


def _load_activity(
    spark: SparkSession, data_dir: str, selection: EventFilter
) -> DataFrame:
    return panels.summarize_activity(selection.apply(read_history(spark, data_dir)))


def top_cross_product_customers(
    spark: SparkSession, data_dir: str, selection: EventFilter = DEFAULT_SELECTION
) -> DataFrame:
    """Return the 15 highest-spending customers with multiple products in the filtered events."""
    return panels.top_cross_product_customers(
        selection.apply(read_history(spark, data_dir))
    )


def saved_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for every saved filter."""
    return saved_filters.saved_filter_kpis(
        read_history(spark, data_dir), read_table(spark, data_dir, "saved_filters")
    )


def publish_dashboards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = explorer.PREVIEW_COLUMNS,
) -> DataFrame:
    """Write dashboard panels, top customers and previews for the unfiltered data and every saved filter."""
    events = _read_history_with_all_columns(spark, data_dir)
    filters = read_table(spark, data_dir, "saved_filters")
    return publishing.publish(
        events, filters, output_path(spark, output_dir, "dashboards"), columns
    )


def _read_history_with_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event history, including columns added through schema evolution."""
    return read_events(spark, table_path(data_dir, "payment_events"))


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of the four filter dimensions."""
    return explorer.get_facet_values(read_history(spark, data_dir))


def facet_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum values for the date and amount filters."""
    return explorer.facet_bounds(read_history(spark, data_dir))


def explore_events(
    spark: SparkSession,
    data_dir: str,
    selection: EventFilter = DEFAULT_SELECTION,
    columns: Sequence[str] = explorer.PREVIEW_COLUMNS,
) -> DataFrame:
    """Return the earliest 100 filtered events with the given columns."""
    only_standard_columns = set(columns) <= {
        *STORED_EVENT.names,
        *explorer.PREVIEW_COLUMNS,
    }
    events = (
        read_history(spark, data_dir)
        if only_standard_columns
        else _read_history_with_all_columns(spark, data_dir)
    )
    return explorer.preview(selection.apply(events), columns)


def export_filtered_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: EventFilter = DEFAULT_EXPORT,
) -> DataFrame:
    """Export all columns of the filtered events as CSV, and read the export back."""
    serving_view = explorer.build_serving_view(
        selection.apply(_read_history_with_all_columns(spark, data_dir))
    )
    path = output_path(spark, output_dir, "filtered_events")
    exports.write_csv(serving_view, path)
    return exports.read_csv(spark, path, serving_view.schema)


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str | None = None
) -> DataFrame:
    """Run SQL on the unfiltered ``payments`` view, defaulting to the count and mean amount per payment type."""
    return explorer.SqlConsole(read_history(spark, data_dir)).query(statement)


def dashboard_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the cube of KPIs and exact customer counts for every combination of dimensions."""
    return store(
        cube.dashboard_cube(read_history(spark, data_dir)),
        output_path(spark, output_dir, "dashboard_cube"),
    )
