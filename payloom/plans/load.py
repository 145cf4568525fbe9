"""Batch loading: validate rows, dead-letter the rejects, write the events and export a snapshot."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.errors import RejectedRowsError
from payloom.functions.text import named
from payloom.functions.times import utc_date, utc_now
from payloom.ingest import feeds, metadata, records
from payloom.ingest.contracts import (
    is_valid,
    validation_count_aggs,
    split_valid_rejected,
)
from payloom.ingest.csv_delivery import read_csv_feeds
from payloom.schema import EVENT_V2, STORED_EVENT
from payloom.sinks.bulk import event_encoding
from payloom.sinks.dead_letters import (
    as_dead_letters,
    dead_letter_path,
    write_dead_letters,
)
from payloom.sinks.event_table import (
    LoadMode,
    export_snapshot,
    resolve_write_schema,
    write_events,
)
from payloom.sinks.output import require_disjoint_paths
from payloom.sources import files
from payloom.sources.feeds import FEEDS
from payloom.sources.tables import table_path
from payloom.workspace import materialize_with_metrics, run_concurrently, working_tables

log = logging.getLogger(__name__)

DELIVERY_DATE_COLUMN = "delivery_date"


@dataclass(frozen=True)
class Destination:
    """The location of a job's event table and the directory for its other outputs.

    The snapshot is named so that ``output_dir`` can serve as the data directory of any analysis.
    """

    output_dir: str
    table: str

    @classmethod
    def under(cls, base_dir: str) -> "Destination":
        """Create a destination rooted at ``base_dir``, with the table in ``events``."""
        return cls(str(base_dir), files.join(base_dir, "events"))

    def path(self, *parts: str) -> str:
        """Return a path under the output directory."""
        return files.join(self.output_dir, *parts)

    @property
    def snapshot(self) -> str:
        """Path to the Parquet export of the full table."""
        return table_path(self.output_dir, "payment_events")

    @property
    def dead_letters(self) -> str:
        """Path to the rejected rows from all loaders, stored as JSON Lines."""
        return self.path("dead_letters")

    def letters_of(self, load_name: str) -> str:
        """Return the path of a load's dead-letter partition, which a rerun of that load overwrites."""
        return dead_letter_path(self.dead_letters, load_name)

    def export(self, spark: SparkSession) -> None:
        """Refresh the snapshot from the event table."""
        export_snapshot(spark, self.table, self.snapshot)

    def require_apart_from(self, spark: SparkSession, *input_paths: str) -> None:
        """Raise if paths overlap such that overwriting an output would destroy an input or another output."""
        require_disjoint_paths(
            spark, *input_paths, self.table, self.snapshot, self.dead_letters
        )


@dataclass(frozen=True)
class LoadStats:
    """A load's total, valid and rejected row counts, and its completion time as an ISO 8601 UTC string."""

    total: int
    valid: int
    errors: int
    timestamp: str


def load_csv_feeds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    table: str,
    mode: LoadMode = "replace",
    strict: bool = False,
    multiline: bool = True,
) -> LoadStats:
    """Load the three CSV feeds in ``input_dir``. A missing feed or column fails before anything is written."""
    destination = Destination(output_dir, table)
    destination.require_apart_from(
        spark, *(files.join(input_dir, feed.file_name) for feed in FEEDS)
    )
    with working_tables():
        return load_feeds(
            read_csv_feeds(spark, input_dir, multiline), destination, mode, strict
        )


def load_feeds(
    lines: DataFrame,
    destination: Destination,
    mode: LoadMode = "replace",
    strict: bool = False,
) -> LoadStats:
    """Validate and load aligned feed lines."""
    return _load(
        with_load_columns(feeds.validate_lines(lines)),
        STORED_EVENT.names,
        destination,
        "feeds",
        mode,
        strict,
    )


def load_records(
    raw_records: DataFrame,
    destination: Destination,
    mode: LoadMode = "replace",
    strict: bool = False,
    flatten: bool = True,
    batch: str | None = None,
) -> LoadStats:
    """Upgrade and load records of any contract version, preserving extra columns.

    Each metadata key becomes a table column. For producers with free-form keys, ``flatten=False``
    keeps them in one ``metadata`` map instead. A named ``batch`` gets its own dead-letter partition.
    """
    validated = with_load_time(records.upgrade(raw_records))
    load_name = f"records-{batch}" if batch else "records"
    return _load(
        validated,
        _record_columns(raw_records),
        destination,
        load_name,
        mode,
        strict,
        flatten,
    )


def load_archive(
    archive: DataFrame,
    destination: Destination,
    mode: LoadMode = "replace",
    strict: bool = False,
) -> LoadStats:
    """Migrate and load a version 1 archive, regardless of the version each row declares."""
    validated = with_load_time(records.migrate(archive))
    return _load(
        validated, _record_columns(archive), destination, "archive", mode, strict
    )


def _record_columns(raw_records: DataFrame) -> list[str]:
    return list(dict.fromkeys([*EVENT_V2.names, "loaded_at", *raw_records.columns]))


def with_load_columns(validated_lines: DataFrame) -> DataFrame:
    """Add ``event_id`` and ``loaded_at`` for the event table, and ``record`` for dead-lettering rejected lines."""
    return feeds.with_rejected_record(
        feeds.with_event_id(with_load_time(validated_lines))
    )


def with_load_time(df: DataFrame) -> DataFrame:
    """Add the current time as ``loaded_at``.

    A scalar literal would be inlined in the generated code, forcing recompilation and JIT warm-up
    for every streaming micro-batch. An array is passed to the generated code by reference instead.
    """
    return df.withColumn("loaded_at", F.explode(F.array(F.lit(utc_now()))))


def with_delivery_date(lines: DataFrame) -> DataFrame:
    """Add the UTC date on which each line landed."""
    return lines.withColumn(DELIVERY_DATE_COLUMN, utc_date("landed_at"))


def to_stored_events(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Filter aligned feed lines to valid rows and project them to the event table schema."""
    return with_load_columns(feeds.get_valid_events(lines)).select(
        *STORED_EVENT.names, *extra_columns
    )


def stage(
    validated: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``columns`` and the dead-letter columns so validation runs once; return the rows and counts."""
    if "line" in validated.columns and "line" not in columns:
        validated = validated.withColumn("line", F.when(~is_valid(), F.col("line")))
    required_columns = dict.fromkeys([*columns, *as_dead_letters(validated).columns])
    with event_encoding(validated.sparkSession):
        return materialize_with_metrics(
            validated.select(*map(named, required_columns)),
            "checked",
            **validation_count_aggs(),
        )


def _load(
    validated: DataFrame,
    columns: Sequence[str],
    destination: Destination,
    load_name: str,
    mode: LoadMode,
    strict: bool,
    flatten: bool = False,
) -> LoadStats:
    """Stage and write rows. Unreadable input, or any reject if ``strict``, fails before any output is modified."""
    with working_tables():
        staged, counts = stage(validated, columns)
        valid, rejected = split_valid_rejected(staged)
        events = valid.select(*map(named, columns))
        dead_letters = as_dead_letters(rejected)
        if strict and counts["errors"]:
            example = dead_letters.drop("record", "line").first()
            raise RejectedRowsError(
                f"{counts['errors']} rows break the contract, for example {example}."
            )
        return write_outputs(
            metadata.flatten(events) if flatten else events,
            dead_letters,
            counts,
            destination,
            mode,
            load_name,
        )


def write_outputs(
    events: DataFrame,
    dead_letters: DataFrame,
    counts: dict[str, int],
    destination: Destination,
    mode: LoadMode,
    load_name: str,
) -> LoadStats:
    """Write dead letters, table, snapshot and ``load_report.json``. Without events, table and snapshot stay."""
    spark = events.sparkSession
    resolve_write_schema(events, destination.table, mode)

    def write_table_and_snapshot() -> None:
        if counts["valid"]:
            write_events(events, destination.table, mode, load_name)
            destination.export(spark)

    run_concurrently(
        spark,
        write_table_and_snapshot,
        lambda: write_dead_letters(dead_letters, destination.letters_of(load_name)),
    )
    stats = LoadStats(**counts, timestamp=utc_now().isoformat())
    files.write_json(spark, destination.path("load_report.json"), asdict(stats))
    log.info(
        "Loaded %d rows into %s and rejected %d.",
        stats.valid,
        destination.table,
        stats.errors,
    )
    return stats
