"""The event table shared by all loaders, stored as Parquet and partitioned by UTC event date.

Appends match columns by name and add new ones to the table schema. A location with a different layout, or a batch
whose types conflict with the table's, is rejected before anything is written.
"""

from collections.abc import Callable
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payloom.errors import UnsafeOutputError
from payloom.functions.times import utc_date, utc_now, is_in_date_range
from payloom.schema import STORED_EVENT, add_event_date_field, drop_fields
from payloom.sinks.bulk import balanced_scan, event_encoding
from payloom.sinks.output import (
    overwrite_writer,
    partition_overwrite_writer,
    write_table,
)
from payloom.sources import files
from payloom.sources.schema_log import TableSchema, record_schema, read_latest_schema
from payloom.sources.tables import read_or_empty
from payloom.workspace import materialize, release

LoadMode = Literal["replace", "append"]

_DATE_PARTITION_PREFIX = "event_date="


def table_schema(spark: SparkSession, table_path: str) -> TableSchema | None:
    """Return the table schema without ``event_date``, or None if nothing has been loaded yet."""
    logged_schema = read_latest_schema(spark, table_path)
    if logged_schema or not _list_date_partitions(spark, table_path):
        return logged_schema
    return TableSchema(
        drop_fields(
            spark.read.parquet(table_path, mergeSchema=True).schema, "event_date"
        ),
        {},
    )


def resolve_write_schema(
    events: DataFrame, table_path: str, mode: LoadMode, load_name: str = ""
) -> TableSchema:
    """Return the schema the table would have after writing ``events``. Raise if the write is not allowed."""
    if mode not in ("replace", "append"):
        raise ValueError(f"The load mode must be replace or append, not {mode!r}.")
    spark = events.sparkSession
    batch_schema = drop_fields(events.schema, "event_date")
    unexpected = [
        name
        for name in files.names_in(spark, table_path)
        if not name.startswith((_DATE_PARTITION_PREFIX, "_", "."))
    ]
    if unexpected:
        raise UnsafeOutputError(
            f"{table_path} holds {unexpected[0]}, so it is no event table. Choose another location."
        )
    stored_schema = table_schema(spark, table_path) if mode == "append" else None
    return (
        stored_schema.widened(batch_schema, load_name)
        if stored_schema
        else TableSchema(batch_schema, {})
    )


def read_event_table(
    spark: SparkSession, table_path: str, schema: StructType | None = None
) -> DataFrame:
    """Read all columns, or those in ``schema``, plus ``event_date``. The result is empty before the first load."""
    stored_schema = table_schema(spark, table_path)
    return read_or_empty(
        spark,
        table_path,
        add_event_date_field(
            schema or (stored_schema.columns if stored_schema else STORED_EVENT)
        ),
    )


def write_events(
    events: DataFrame, table_path: str, mode: LoadMode = "replace", load_name: str = ""
) -> None:
    """Overwrite the table with ``events``, or append them without modifying existing files.

    An overwrite is fully computed before any partition is replaced, so a failed computation loses no data.
    """
    spark = events.sparkSession
    schema = resolve_write_schema(events, table_path, mode, load_name)
    if mode == "replace":
        _overwrite_date_partitions(events, table_path, lambda _: True)
        record_schema(spark, table_path, schema)
    else:
        record_schema(spark, table_path, schema)
        with event_encoding(spark):
            _rebalance_by_date(events).write.mode("append").partitionBy(
                "event_date"
            ).parquet(table_path)


def append_once(events: DataFrame, table_path: str, load_name: str) -> None:
    """Append ``events`` without scanning the table, using ``load_name`` as the idempotency key.

    Files are written to a staging directory, followed by a commit marker, and only then moved into the date
    partitions. A retry that finds the marker only completes the remaining moves.
    """
    spark = events.sparkSession
    staging_dir = files.join(table_path, "_loads", load_name)
    commit_marker_path = files.join(staging_dir, "_receipt.json")
    if files.read_json(spark, commit_marker_path) is None:
        record_schema(
            spark,
            table_path,
            resolve_write_schema(events, table_path, "append", load_name),
        )
        with event_encoding(spark):
            overwrite_writer(_rebalance_by_date(events), staging_dir).partitionBy(
                "event_date"
            ).format("parquet").save()
        files.write_json(spark, commit_marker_path, {"written_at": utc_now()})
    for partition in _list_date_partitions(spark, staging_dir):
        files.move_contents(
            spark, files.join(staging_dir, partition), files.join(table_path, partition)
        )


def append_missing(
    events: DataFrame, table_path: str, load_name: str = "", among: Column | None = None
) -> None:
    """Append the ``events`` whose IDs are not already in the table.

    The lookup is limited to each event's date partition and to rows matching the optional ``among`` predicate.
    """
    join_keys = ["event_date", "event_id"]
    incoming = events.withColumn("event_date", utc_date("event_timestamp"))
    existing = read_event_table(events.sparkSession, table_path, events.schema)
    existing = (existing if among is None else existing.filter(among)).select(
        *join_keys
    )
    matched_keys = materialize(
        existing.join(incoming, join_keys, "semi").distinct(), "present"
    )
    write_events(
        incoming.join(matched_keys, join_keys, "anti").select(*events.columns),
        table_path,
        "append",
        load_name,
    )
    release(matched_keys)


def overwrite_date_range(
    events: DataFrame, table_path: str, start_date: date, end_date: date
) -> None:
    """Overwrite the partitions from ``start_date`` through ``end_date`` with the ``events`` in that range.

    Other partitions are neither read nor rewritten.
    """
    record_schema(
        events.sparkSession,
        table_path,
        resolve_write_schema(events, table_path, "append", f"reload-{start_date}"),
    )
    in_range = events.filter(is_in_date_range("event_timestamp", start_date, end_date))
    _overwrite_date_partitions(
        in_range,
        table_path,
        lambda day: start_date.isoformat() <= day <= end_date.isoformat(),
    )


def export_snapshot(spark: SparkSession, table_path: str, snapshot_path: str) -> None:
    """Overwrite the snapshot with a full copy of the table, as unpartitioned Parquet that any tool can read.

    The copy needs no shuffle and keeps rows clustered by date, so time range filters can still skip row groups.
    """
    if schema := table_schema(spark, table_path):
        with event_encoding(spark), balanced_scan(spark, table_path):
            write_table(
                read_event_table(spark, table_path, schema.columns).drop("event_date"),
                snapshot_path,
            )
        record_schema(spark, snapshot_path, schema)


def _overwrite_date_partitions(
    events: DataFrame, table_path: str, should_overwrite: Callable[[str], bool]
) -> None:
    spark = events.sparkSession
    observation = Observation()
    observed = _rebalance_by_date(events).observe(
        observation, F.collect_set("event_date").cast("array<string>").alias("days")
    )
    with event_encoding(spark):
        partition_overwrite_writer(observed, table_path, "event_date").format(
            "parquet"
        ).save()

    # Dynamic partition overwrite skips dates with no incoming rows, so clear any stale data for them explicitly.
    stored_days = {
        name.removeprefix(_DATE_PARTITION_PREFIX)
        for name in _list_date_partitions(spark, table_path)
    }
    for day in filter(
        should_overwrite, sorted(stored_days - set(observation.get["days"]))
    ):
        partition_dir = files.join(table_path, _DATE_PARTITION_PREFIX + day)
        if any(
            not name.startswith(("_", "."))
            for name in files.names_in(spark, partition_dir)
        ):
            overwrite_writer(
                _rebalance_by_date(events).limit(0), partition_dir
            ).partitionBy("event_date").format("parquet").save()


def _list_date_partitions(spark: SparkSession, table_path: str) -> list[str]:
    return [
        name
        for name in files.names_in(spark, table_path)
        if name.startswith(_DATE_PARTITION_PREFIX)
    ]


def _rebalance_by_date(events: DataFrame) -> DataFrame:
    """Add ``event_date`` and rebalance on it to avoid small files and split skewed dates across tasks."""
    return events.withColumn("event_date", utc_date("event_timestamp")).hint(
        "rebalance", "event_date"
    )
