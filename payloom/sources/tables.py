"""Batch and streaming readers for the Parquet tables in a data directory.

Each table is stored as ``<name>.parquet``, either a single file or a directory of files. Schemas are
explicit, so opening a table reads no footers and streams can start on an empty directory.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StructType,
    TimestampType,
)

from payloom.errors import NotStoredError
from payloom.schema import (
    EVENT_V1,
    EVENT_V2,
    MONEY,
    STORED_EVENT,
    TEXT,
    make_schema,
    drop_fields,
)
from payloom.sources import files
from payloom.sources.feeds import FEEDS
from payloom.sources.schema_log import read_latest_schema

SCHEMAS: dict[str, StructType] = {
    **{
        feed.table: make_schema(
            row_id=LongType(),
            **dict.fromkeys(feed.columns, TEXT),
            landed_at=TimestampType(),
        )
        for feed in FEEDS
    },
    "feed_files": make_schema(
        file_id=LongType(), source_system=TEXT, content=TEXT, landed_at=TimestampType()
    ),
    "event_records": make_schema(
        record_id=LongType(),
        **dict.fromkeys(drop_fields(EVENT_V2, "schema_version").names, TEXT),
        schema_version=IntegerType(),
        received_at=TimestampType(),
    ),
    "event_messages": make_schema(
        message_id=LongType(), payload=TEXT, received_at=TimestampType()
    ),
    "legacy_events": EVENT_V1,
    "payment_events": STORED_EVENT,
    "saved_filters": make_schema(
        filter_id=LongType(),
        **dict.fromkeys(
            ("source_systems", "payment_types", "statuses", "currencies"),
            ArrayType(TEXT),
        ),
        date_from=DateType(),
        date_to=DateType(),
        amount_min=MONEY,
        amount_max=MONEY,
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 256 * 2**30
) -> DataFrame:
    """Stream table ``name`` in size-limited micro-batches, processing each file once regardless of its age."""
    # By default Spark skips files over a week older than the newest one, which would drop a backlog moved in later.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )
    # The file source requires a directory or a glob; a single-name glob also matches a single file.
    return reader.parquet(files.join(data_dir, f"{{{name}.parquet}}"))


def list_files(spark: SparkSession, table: str) -> DataFrame:
    """List a table's data files by ``path``, with a version identifier ``file`` that changes with the content."""
    return spark.read.format("binaryFile").load(table).select(_file_version(), "path")


def read_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given Parquet files from :func:`list_files`, tagging each row with its ``file`` identifier."""
    if not paths:
        return empty_dataframe(spark, StructType([*schema, *make_schema(file=TEXT)]))
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    return (
        spark.read.schema(schema)
        .parquet(*escaped_paths)
        .select(*schema.names, _file_version())
    )


def _file_version() -> Column:
    modified_at = F.unix_micros("_metadata.file_modification_time")
    return F.concat_ws(
        " ", "_metadata.file_path", "_metadata.file_size", modified_at
    ).alias("file")


def require_events(spark: SparkSession, path: str) -> None:
    """Raise :class:`NotStoredError` if no events have been written to ``path``."""
    if not files.exists(spark, path):
        raise NotStoredError(
            f"There are no payment events at {path} yet. Run a load first."
        )


def read_events(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the event table or snapshot at ``path``, with all columns unless ``schema`` is given."""
    require_events(spark, path)
    if latest_schema := read_latest_schema(spark, path):
        schema = schema or latest_schema.columns
    return (
        spark.read.schema(schema).parquet(path)
        if schema
        else spark.read.parquet(path, mergeSchema=True)
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payment events stored in ``data_dir``."""
    return read_events(spark, table_path(data_dir, "payment_events"), STORED_EVENT)


def read_or_empty(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a job's output at ``path``, or return an empty DataFrame if the job wrote nothing."""
    if not files.exists(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).format(file_format).options(**options).load(path)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.range(0).to(schema.toNullable()).limit(0)
