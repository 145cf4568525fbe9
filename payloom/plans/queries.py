"""End-to-end batch jobs over the tables in a data directory.

Each job returns a view of its output. If ``output_dir`` is set, tables are persisted there under a
job-specific name; otherwise they go to working storage and last for the lifetime of the application.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payloom.functions.amounts import money_sum
from payloom.functions.arrays import array_literal
from payloom.functions.times import utc_day_start, utc_date, is_in_date_range
from payloom.ingest import metadata
from payloom.ingest.feeds import read_feed_tables
from payloom.ingest.queries import feed_dead_letters
from payloom.operators.latest import deduplicate_payments
from payloom.plans import incremental, landed_files, load, repair, reporting
from payloom.plans.load import Destination
from payloom.plans.merge import CurrentPayments
from payloom.plans.state_history import StateHistory
from payloom.plans.volume_summary import VolumeSummary
from payloom.schema import (
    EVENT_V2,
    METADATA_PREFIX,
    PAYMENT_FIELDS,
    STORED_EVENT,
    metadata_columns,
)
from payloom.sinks.bulk import balanced_scan
from payloom.sinks.dead_letters import read_rejected_lines
from payloom.sinks.event_table import read_event_table, table_schema, write_events
from payloom.sinks.output import write_table
from payloom.sources import files
from payloom.sources.tables import (
    read_events,
    read_history,
    read_table,
    stream_table,
    table_path,
)
from payloom.streaming.ingest import await_ingest_and_export, start_message_ingest
from payloom.workspace import output_path


def append_payment_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feeds to a copy of the history and aggregate the exported snapshot by day and source."""
    destination = _destination(spark, output_dir, "appended_history")
    _copy_history(spark, data_dir, destination, export=False)
    if not load.load_feeds(
        read_feed_tables(spark, data_dir), destination, "append"
    ).valid:
        destination.export(spark)
    return _totals_by_day(read_events(spark, destination.snapshot, STORED_EVENT))


def load_all_channels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_date: date = date(2025, 7, 1),
    end_date: date = date(2025, 7, 3),
) -> DataFrame:
    """Run every loader sequentially against one event table and return the snapshot totals after each step."""
    destination = _destination(spark, output_dir, "all_channels")
    lines = read_feed_tables(spark, data_dir)
    messages = stream_table(spark, data_dir, "event_messages")
    steps = [
        lambda: _copy_history(spark, data_dir, destination),
        lambda: incremental.load_deliveries(spark, data_dir, destination),
        lambda: repair.reload_days(lines, destination, start_date, end_date),
        lambda: repair.replay(
            read_rejected_lines(spark, destination.dead_letters), destination
        ),
        lambda: landed_files.load_files(
            read_table(spark, data_dir, "feed_files"), destination, "append"
        ),
        lambda: load.load_records(
            read_table(spark, data_dir, "event_records"), destination, "append"
        ),
        lambda: await_ingest_and_export(
            spark,
            start_message_ingest(messages, destination, flatten=True),
            destination,
        ),
    ]
    checkpoint_path = destination.path("finished_steps.json")
    completed_steps = files.read_json(spark, checkpoint_path) or 0
    for step_no, step in enumerate(steps[completed_steps:], completed_steps + 1):
        step()
        totals = _totals_by_source(read_events(spark, destination.snapshot))
        with balanced_scan(spark, destination.snapshot):
            write_table(totals, destination.path("totals", f"step={step_no}"))
        files.write_json(spark, checkpoint_path, step_no)
    totals = spark.read.parquet(destination.path("totals"))
    return totals.select("step", *totals.drop("step").columns)


def evolve_event_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append daily records to a copy of the history, adding a column per metadata key, and profile those columns."""
    destination = _destination(spark, output_dir, "evolved")
    raw_records = read_table(spark, data_dir, "event_records")
    _copy_history(spark, data_dir, destination)
    for (day,) in sorted(
        raw_records.select(utc_date("received_at")).distinct().collect()
    ):
        load.load_records(
            raw_records.filter(is_in_date_range("received_at", day, day)),
            destination,
            "append",
            batch=str(day),
        )

    snapshot = read_events(spark, destination.snapshot)
    added_by = table_schema(spark, destination.table).added_by
    added_on = {
        name: batch.removeprefix("records-") for name, batch in added_by.items()
    }
    lineage = [
        {"column_name": name, "added_on": added_on.get(name)}
        for name in metadata_columns(snapshot.columns)
    ]
    column_info = snapshot.agg(F.count("*").alias("row_count")).select(
        F.inline(array_literal(lineage, "struct<column_name: string, added_on: date>")),
        "row_count",
    )
    value_counts = (
        metadata.unflatten(snapshot)
        .select(F.explode("metadata"))
        .groupBy("key", "value")
        .count()
    )
    column_stats = value_counts.groupBy(
        F.concat(F.lit(METADATA_PREFIX), "key").alias("column_name")
    ).agg(F.sum("count").alias("filled_count"), F.count("*").alias("distinct_count"))
    profile = column_info.join(column_stats, "column_name", "left").fillna(0)
    return profile.select(
        "column_name", "added_on", "filled_count", "distinct_count", "row_count"
    )


def load_landed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered CSV files, quarantine unusable ones, and return record counts for every file."""
    destination = _destination(spark, output_dir, "landed_files")
    return landed_files.load_files(
        read_table(spark, data_dir, "feed_files"), destination
    )


def load_versioned_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upgrade, validate and load the submitted records, and return the table with each record's metadata keys."""
    destination = _destination(spark, output_dir, "records")
    raw_records = read_table(spark, data_dir, "event_records")
    load.load_records(raw_records, destination, flatten=False)
    loaded = read_event_table(
        spark,
        destination.table,
        StructType([raw_records.schema["record_id"], *EVENT_V2]),
    )
    metadata_keys = F.array_join(F.sort_array(F.map_keys("metadata")), ",").alias(
        "metadata_keys"
    )
    return loaded.select(
        "record_id", "event_id", *PAYMENT_FIELDS, metadata_keys, "schema_version"
    )


def migrate_v1_to_v2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the version 1 archive to a version 2 table, dead-lettering rows that violate the stricter contract."""
    destination = _destination(spark, output_dir, "migrated_archive")
    load.load_archive(read_table(spark, data_dir, "legacy_events"), destination)
    migrated = read_event_table(spark, destination.table, EVENT_V2)
    return migrated.withColumn("metadata", F.to_json("metadata")).select(
        *EVENT_V2.names
    )


def analytics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the five standard reports on the history and return their union in a common schema."""
    reports = reporting.publish_reports(
        read_history(spark, data_dir), output_path(spark, output_dir)
    )
    return reporting.union_reports(reports)


def load_schema_evolution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive, append the wider history, and return non-null counts per column and schema version."""
    table = output_path(spark, output_dir, "all_events")
    write_events(read_table(spark, data_dir, "legacy_events"), table)
    write_events(read_history(spark, data_dir), table, "append", "history")

    events = read_event_table(spark, table).drop("event_date")
    added_by = table_schema(spark, table).added_by
    stats = [
        F.struct(F.lit(name), F.lit(name in added_by), F.count("*"), F.count(name))
        for name in events.columns
    ]
    stats_by_version = events.groupBy("schema_version").agg(
        F.array(*stats).alias("columns")
    )
    profile_columns = F.inline("columns").alias(
        "column_name", "added", "row_count", "filled_count"
    )
    return stats_by_version.select("schema_version", profile_columns)


def merge_feed_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize a table of current payments from the history, upsert the feeds into it, and return it."""
    payments = CurrentPayments(
        spark, _destination(spark, output_dir, "current_payments")
    )
    payments.start(read_history(spark, data_dir))
    payments.merge(read_feed_tables(spark, data_dir))
    return payments.read().select(*PAYMENT_FIELDS, "action")


def payment_state_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 payment table from the history, apply the feeds, and return all versions."""
    state_history = StateHistory(spark, output_path(spark, output_dir, "state_history"))
    state_history.add_events(read_history(spark, data_dir))
    state_history.add_lines(read_feed_tables(spark, data_dir))
    return state_history.versions()


def incremental_daily_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Load each pending daily delivery exactly once and report on all deliveries loaded so far."""
    destination = _destination(spark, output_dir, "deliveries")
    incremental.load_deliveries(spark, data_dir, destination, through)
    return incremental.delivery_report(spark, destination)


def reload_event_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_date: date = date(2025, 6, 30),
    end_date: date = date(2025, 7, 2),
    landed_before: date = date(2025, 7, 4),
) -> DataFrame:
    """Load events that landed before a cutoff, backfill the date range from all lines, and return daily totals."""
    destination = _destination(spark, output_dir, "reloaded_days")
    lines = read_feed_tables(spark, data_dir)
    write_events(
        load.to_stored_events(
            lines.filter(F.col("landed_at") < utc_day_start(landed_before))
        ),
        destination.table,
    )
    repair.reload_days(lines, destination, start_date, end_date)
    totals = _totals_by_day(read_event_table(spark, destination.table))
    return totals.withColumn(
        "reloaded", F.col("event_date").between(start_date, end_date)
    )


def dedupe_reloaded_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a deduplicated copy of the history, keeping the latest row for each payment."""
    table = output_path(spark, output_dir, "repaired_events")
    deduped = deduplicate_payments(read_history(spark, data_dir))
    write_events(deduped, table)
    return read_event_table(spark, table, deduped.schema).select(
        "event_id", *PAYMENT_FIELDS, "loaded_at", "copies"
    )


def refresh_daily_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_before: date = date(2025, 6, 29),
) -> DataFrame:
    """Build a daily volume summary from loads before a cutoff, apply later loads incrementally, and return it."""
    history_path = table_path(data_dir, "payment_events")
    summary = VolumeSummary(spark, output_path(spark, output_dir, "daily_volume"))
    summary.start(history_path, loaded_before)
    summary.refresh(history_path)
    return summary.read()


def reconcile_feeds_with_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the feeds with the history and return totals for missing, mismatched and matching payments."""
    path = output_path(spark, output_dir, "reconciliation")
    return repair.reconcile(
        read_history(spark, data_dir), read_feed_tables(spark, data_dir), path
    )


def replay_dead_letters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feeds' dead letters, normalize their status and currency, and load those that pass revalidation."""
    destination = _destination(spark, output_dir, "replay")
    return repair.replay(
        feed_dead_letters(spark, data_dir, destination.output_dir), destination
    )


def _destination(spark: SparkSession, output_dir: str | None, name: str) -> Destination:
    return Destination.under(output_path(spark, output_dir, name))


def _copy_history(
    spark: SparkSession, data_dir: str, destination: Destination, export: bool = True
) -> None:
    history_path = table_path(data_dir, "payment_events")
    destination.require_apart_from(spark, history_path)
    write_events(read_events(spark, history_path), destination.table)
    if export:
        destination.export(spark)


def _totals_by_source(events: DataFrame) -> DataFrame:
    grouped = metadata.unflatten(events).groupBy("source_system")
    return grouped.agg(
        F.count("*").alias("event_count"),
        money_sum().alias("total_amount"),
        F.count(F.coalesce("counterparty_id", "counterparty_name")).alias(
            "with_counterparty"
        ),
        F.sum(F.size("metadata")).alias("metadata_values"),
    )


def _totals_by_day(events: DataFrame) -> DataFrame:
    grouped = events.groupBy(
        utc_date("event_timestamp").alias("event_date"), "source_system"
    )
    return grouped.agg(
        F.count("*").alias("event_count"), money_sum().alias("total_amount")
    )
