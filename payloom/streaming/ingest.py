"""Streaming ingestion that appends each incoming row exactly once, to either a table or the dead letters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from payloom.functions.text import fingerprint, named
from payloom.ingest import feeds, messages, metadata
from payloom.ingest.contracts import split_valid_rejected
from payloom.plans.load import Destination, with_load_columns, stage, with_load_time
from payloom.schema import EVENT_V2, STORED_EVENT
from payloom.sinks.dead_letters import as_dead_letters, write_dead_letters
from payloom.sinks.event_table import append_once
from payloom.sinks.output import write_table
from payloom.sources import files
from payloom.sources.feeds import Feed
from payloom.streaming.runner import (
    batch_partition_path,
    batch_name,
    deduplicate_stream,
    start_foreach_batch,
)
from payloom.workspace import run_concurrently, working_tables

FEED_EVENT = StructType([StructField("row_id", LongType()), *STORED_EVENT])
MESSAGE_EVENT = StructType([StructField("message_id", LongType()), *EVENT_V2])


def start_feed_ingest(
    lines: DataFrame, destination: Destination, interval: str | None = None
) -> StreamingQuery:
    """Validate a stream of aligned feed lines, appending valid ones to the event table and dead-lettering the rest."""
    job_dir = destination.path("feed_stream")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load = batch_name(batch.sparkSession, "feeds", job_dir, batch_id)
        _write_events_and_dead_letters(
            with_load_columns(feeds.validate_lines(batch)),
            FEED_EVENT.names,
            destination,
            load,
        )

    return start_foreach_batch(lines, write_batch, job_dir, interval)


def start_message_ingest(
    topic: DataFrame,
    destination: Destination,
    interval: str | None = None,
    flatten: bool = False,
) -> StreamingQuery:
    """Load or dead-letter each message from an at-least-once topic, deduplicating on ``message_id``.

    Redeliveries are dropped before payloads are parsed, and only the IDs are kept in state. Metadata stays in a
    single map so that messages cannot add columns to the table. Set ``flatten`` to get one column per key instead.
    """
    job_dir = destination.path("message_stream")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load = batch_name(batch.sparkSession, "messages", job_dir, batch_id)
        _write_events_and_dead_letters(
            with_load_time(messages.validate_messages(batch)),
            [*MESSAGE_EVENT.names, "loaded_at"],
            destination,
            load,
            flatten,
        )

    unique_messages = deduplicate_stream(
        topic.select("message_id", "payload"), ["message_id"]
    )
    return start_foreach_batch(unique_messages, write_batch, job_dir, interval)


def await_ingest_and_export(
    spark: SparkSession, query: StreamingQuery, destination: Destination
) -> None:
    """Wait for an ingest started without an interval to process all available data, then export the snapshot.

    Exporting copies the whole table, so long-running streams defer it to the next load or ``export`` command.
    """
    query.awaitTermination()
    destination.export(spark)


@working_tables()
def _write_events_and_dead_letters(
    checked: DataFrame,
    columns: Sequence[str],
    destination: Destination,
    load: str,
    flatten: bool = False,
) -> None:
    # Evaluate the batch once for both outputs; this evaluation also updates any streaming state.
    valid, rejected = split_valid_rejected(stage(checked, columns)[0])
    events = valid.select(*columns)
    run_concurrently(
        checked.sparkSession,
        lambda: append_once(
            metadata.flatten(events) if flatten else events, destination.table, load
        ),
        lambda: write_dead_letters(
            as_dead_letters(rejected), destination.letters_of(load)
        ),
    )


def start_feed_deduplication(
    lines: DataFrame, feed: Feed, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate a raw feed, appending the first occurrence of each line to the ``lines`` table in ``output_dir``.

    Lines that differ in any field, such as status changes and corrections, are all retained. Only a digest of each
    line is kept in state.
    """
    normalized = lines.select(*map(named, feed.columns)).fillna("")
    hashed = normalized.withColumn(
        "digest", F.unhex(fingerprint(*map(named, feed.columns)))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_table(
            batch, batch_partition_path(files.join(output_dir, "lines"), batch_id)
        )

    return start_foreach_batch(
        deduplicate_stream(hashed, ["digest"]).drop("digest"),
        write_batch,
        output_dir,
        interval,
    )
