"""Ingestion queries over the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.json_text import json_object
from payloom.ingest import feeds, landed_files, metadata, records
from payloom.ingest.contracts import CONTRACTS, is_valid
from payloom.operators.projection import with_columns_evaluated_once
from payloom.schema import (
    METADATA_PREFIX,
    PAYMENT_FIELDS,
    STORED_EVENT,
    metadata_columns,
    drop_fields,
)
from payloom.sinks import exports
from payloom.sinks.dead_letters import (
    as_dead_letters,
    dead_letter_path,
    read_dead_letters,
    write_dead_letters,
)
from payloom.sinks.output import store
from payloom.sources.feeds import BILLS, CARDS, FEEDS, TRANSFERS, Feed
from payloom.sources.tables import read_history, read_table
from payloom.workspace import materialize, output_path, release


def normalize_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every card feed line into a canonical event. Unparseable values become null."""
    return _normalize_feed(spark, data_dir, CARDS)


def normalize_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every transfer feed line into a canonical event for the sender. Unparseable values become null."""
    return _normalize_feed(spark, data_dir, TRANSFERS)


def normalize_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every bill feed line into a canonical event. Unparseable values become null."""
    return _normalize_feed(spark, data_dir, BILLS)


def _normalize_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    events_df = feeds.normalize(
        feeds.align_feed(read_table(spark, data_dir, feed.table), feed)
    )
    return events_df.select(
        "row_id",
        *PAYMENT_FIELDS,
        *metadata_columns(list(feed.columns.values())),
        "schema_version"
    )


def unify_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all feeds into the canonical schema, with each line's validation error codes."""
    validated_df = feeds.validate_lines(feeds.read_feed_tables(spark, data_dir))
    return validated_df.select(
        "row_id",
        *PAYMENT_FIELDS,
        *metadata_columns(validated_df.columns),
        "error_codes"
    )


def run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, valid and rejected lines for each feed and for ``all``, without loading anything."""
    source_system = F.col("source_system")
    valid = F.col("valid")
    conditions = {
        feed.source_system: source_system == feed.source_system for feed in FEEDS
    } | {"all": F.lit(True)}
    counts = [
        F.struct(F.lit(name), F.count_if(condition), F.count_if(condition & valid))
        for name, condition in conditions.items()
    ]
    validated_df = feeds.validate_lines(
        feeds.read_feed_tables(spark, data_dir)
    ).withColumn("valid", is_valid())
    return (
        validated_df.agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts").alias("source_system", "total", "valid"))
        .withColumn("errors", F.col("total") - valid)
    )


def feed_dead_letters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected feed lines as dead letters with their raw values and all error codes, then read them back."""
    validated_df = feeds.with_rejected_record(
        feeds.validate_lines(feeds.read_feed_tables(spark, data_dir))
    )
    path = dead_letter_path(
        output_path(spark, output_dir, "dead_letters"), "feed_tables"
    )
    write_dead_letters(as_dead_letters(validated_df.filter(~is_valid())), path)
    return read_dead_letters(spark, path)


def scan_feed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw cells of every delivered CSV file by header name, flagging records with the wrong column count."""
    return landed_files.scan_cells(read_table(spark, data_dir, "feed_files"))


def validate_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate submitted records against the flat v1 contract, which has no amount sign or currency rule."""
    return records.validate(read_table(spark, data_dir, "event_records"), 1).select(
        "record_id", "valid", "error_codes"
    )


def validate_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate submitted records against the v2 contract: required fields, types, enums, amount and currency."""
    return records.validate(read_table(spark, data_dir, "event_records"), 2).select(
        "record_id", "valid", "error_codes"
    )


def validate_by_version(
    spark: SparkSession, data_dir: str, versions: Sequence[int] = tuple(CONTRACTS)
) -> DataFrame:
    """Compare each producer's validation results across contract versions before one is enforced."""
    return records.compare_versions(
        read_table(spark, data_dir, "event_records"), versions
    )


def flatten_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write submitted records with one column per metadata key, and return one row per non-null metadata value."""
    records_df = read_table(spark, data_dir, "event_records").withColumnRenamed(
        "metadata", "text"
    )
    parsed_df = materialize(
        with_columns_evaluated_once(
            records_df, metadata=json_object(F.col("text"))
        ).drop("text"),
        "parsed",
    )
    stored_df = metadata.unflatten(
        store(
            metadata.flatten(parsed_df), output_path(spark, output_dir, "flat_records")
        )
    )
    release(parsed_df)
    entries_df = stored_df.select("record_id", F.explode_outer("metadata")).filter(
        F.isnotnull("value")
    )
    return entries_df.select(
        "record_id",
        F.concat(F.lit(METADATA_PREFIX), "key").alias("column_name"),
        "value",
    )


def serialize_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stored events as JSON records with lossless amounts and timestamps, then read them back."""
    path = output_path(spark, output_dir, "event_records")
    exports.write_records(metadata.unflatten(read_history(spark, data_dir)), path)
    keys = [
        name.removeprefix(METADATA_PREFIX)
        for name in metadata_columns(STORED_EVENT.names)
    ]
    return metadata.flatten(exports.read_records(spark, path), keys).select(
        *drop_fields(STORED_EVENT, "loaded_at").names
    )
