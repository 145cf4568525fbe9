"""Incremental, exactly-once loading of daily feed deliveries."""

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, MapType, StructField, StructType

from payloom.functions.amounts import exact_sum, money_sum
from payloom.functions.times import utc_date, utc_now, is_in_date_range
from payloom.ingest import feeds
from payloom.ingest.contracts import split_valid_rejected
from payloom.operators.projection import union_all
from payloom.plans.load import (
    DELIVERY_DATE_COLUMN,
    Destination,
    with_load_columns,
    stage,
    with_delivery_date,
)
from payloom.schema import STORED_EVENT, TEXT, make_schema
from payloom.sinks.dead_letters import (
    FEED_DEAD_LETTER,
    LOAD_COLUMN,
    as_dead_letters,
    read_dead_letters,
)
from payloom.sinks.event_table import append_missing, read_event_table
from payloom.sinks.keyed_table import KeyedTable
from payloom.sinks.output import partition_overwrite_writer
from payloom.sources import files
from payloom.sources.feeds import FEEDS, Feed
from payloom.sources.tables import (
    SCHEMAS,
    list_files,
    read_files,
    read_or_empty,
    table_path,
)
from payloom.workspace import working_tables

_FILE_INDEX_SCHEMA = make_schema(
    file=TEXT, source_system=TEXT, delivery_date=DateType(), lines=LongType()
)
_LEDGER_SCHEMA = make_schema(delivery_date=DateType(), lines=MapType(TEXT, LongType()))


def load_deliveries(
    spark: SparkSession,
    data_dir: str,
    destination: Destination,
    through: date | None = None,
    days_per_step: int = 7,
) -> list[date]:
    """Load pending deliveries up to and including ``through``, oldest first, and return their dates.

    A delivery is all feed lines in ``data_dir`` that landed on one UTC day. A file index tracks line counts
    per input file and day, so a run reads only new files and those belonging to pending deliveries.
    A delivery is recorded in the ledger after it is written. If it was partially written, has grown since,
    or was partially loaded by a backfill, only the events missing from the table are appended.
    A backlog is processed in batches of ``days_per_step`` deliveries, which share their feed scans.
    """
    file_index = _refresh_file_index(spark, data_dir, destination)
    eligible = (
        file_index.filter(F.col(DELIVERY_DATE_COLUMN) <= through)
        if through
        else file_index
    )
    line_counts: dict[date, dict[str, int]] = defaultdict(dict)
    for day, source_system, count in (
        eligible.groupBy(DELIVERY_DATE_COLUMN, "source_system").sum("lines").collect()
    ):
        line_counts[day][source_system] = count
    loaded_counts = dict(
        _read_ledger(spark, destination)
        .groupBy(DELIVERY_DATE_COLUMN)
        .sum("lines")
        .collect()
    )
    pending_days = sorted(
        day
        for day in line_counts
        if loaded_counts.get(day, 0) < sum(line_counts[day].values())
    )

    for start in range(0, len(pending_days), days_per_step):
        days = pending_days[start : start + days_per_step]
        _write_deliveries(
            _read_listed_files(
                file_index.filter(F.col(DELIVERY_DATE_COLUMN).isin(days))
            ),
            days,
            destination,
        )
        if days[-1] == pending_days[-1]:
            destination.export(spark)
        for day in days:
            entry = {
                DELIVERY_DATE_COLUMN: day,
                "lines": line_counts[day],
                "finished_at": utc_now(),
            }
            files.write_json(spark, destination.path("ledger", f"{day}.json"), entry)
    return pending_days


def delivery_report(spark: SparkSession, destination: Destination) -> DataFrame:
    """Compare ledger line counts with event and dead-letter counts for each completed delivery and feed.

    ``late`` counts events whose event date is earlier than their delivery date.
    """
    group_keys = [DELIVERY_DATE_COLUMN, "source_system"]
    events = read_event_table(
        spark, destination.table, _add_delivery_date_field(STORED_EVENT)
    )
    dead_letters = read_dead_letters(
        spark, destination.dead_letters, _add_delivery_date_field(FEED_DEAD_LETTER)
    )
    report_inputs = [
        _read_ledger(spark, destination),
        events.select(*group_keys, "event_timestamp", "amount"),
        dead_letters.select(*group_keys, "error_codes"),
    ]
    return (
        union_all(report_inputs)
        .groupBy(*group_keys)
        .agg(
            exact_sum("lines").alias("total"),
            F.count("amount").alias("valid"),
            F.count("error_codes").alias("errors"),
            F.count_if(utc_date("event_timestamp") < F.col(DELIVERY_DATE_COLUMN)).alias(
                "late"
            ),
            money_sum().alias("total_amount"),
        )
        .filter(F.col("total") > 0)
    )


def _refresh_file_index(
    spark: SparkSession, data_dir: str, destination: Destination
) -> DataFrame:
    """Upsert line counts for new or changed files and return the index entries for all current files."""
    index = KeyedTable(
        spark,
        destination.path("input_files"),
        ["file", "source_system", DELIVERY_DATE_COLUMN],
    )
    current_files = union_all(
        list_files(spark, table_path(data_dir, feed.table)).withColumn(
            "source_system", F.lit(feed.source_system)
        )
        for feed in FEEDS
    )
    new_lines = _read_listed_files(
        current_files.join(index.read(schema=_FILE_INDEX_SCHEMA), "file", "anti")
    )
    if new_lines.inputFiles():
        index.upsert(
            new_lines.groupBy(*index.keys).agg(F.count("*").alias("lines")),
            index.next_version(),
        )
    return index.read(schema=_FILE_INDEX_SCHEMA).join(
        current_files.select("file", "path"), "file"
    )


def _read_listed_files(listing: DataFrame) -> DataFrame:
    """Read the listed files as aligned feed lines, including their ``file`` and delivery date."""
    source_paths = listing.select("source_system", "path").distinct().collect()

    def read_feed(feed: Feed) -> DataFrame:
        paths = [
            path
            for source_system, path in source_paths
            if source_system == feed.source_system
        ]
        return read_files(listing.sparkSession, paths, SCHEMAS[feed.table])

    return with_delivery_date(feeds.union_feeds(read_feed))


@working_tables()
def _write_deliveries(
    lines: DataFrame, days: list[date], destination: Destination
) -> None:
    in_batch = F.col(DELIVERY_DATE_COLUMN).isin(days)
    columns = _add_delivery_date_field(STORED_EVENT).names
    batch_lines = lines.filter(
        is_in_date_range("landed_at", days[0], days[-1]) & in_batch
    ).drop("file")
    valid, rejected = split_valid_rejected(
        stage(with_load_columns(feeds.validate_lines(batch_lines)), columns)[0]
    )
    append_missing(
        valid.select(*columns), destination.table, f"delivery-{days[0]}", among=in_batch
    )
    dead_letters = as_dead_letters(rejected, DELIVERY_DATE_COLUMN).withColumn(
        LOAD_COLUMN, F.concat_ws("-", F.lit("delivery"), DELIVERY_DATE_COLUMN)
    )
    partition_overwrite_writer(
        dead_letters, destination.dead_letters, LOAD_COLUMN
    ).format("json").save()


def _read_ledger(spark: SparkSession, destination: Destination) -> DataFrame:
    entries = read_or_empty(
        spark, destination.path("ledger"), _LEDGER_SCHEMA, "json", multiLine="true"
    )
    return entries.select(
        DELIVERY_DATE_COLUMN, F.explode("lines").alias("source_system", "lines")
    )


def _add_delivery_date_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(DELIVERY_DATE_COLUMN, DateType())])
