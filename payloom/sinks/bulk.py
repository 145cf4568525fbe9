"""Settings for bulk event reads and writes. They affect performance and encoding, not the data."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from payloom.session import default_settings
from payloom.sources import files

_TASKS_PER_CORE = 4
_MIN_BYTES_PER_TASK = 4 * 2**20

# Dictionary encoding is slow and saves little space for high-cardinality columns.
_HIGH_CARDINALITY_COLUMNS = (
    "event_id",
    "source_event_id",
    "customer_id",
    "amount",
    "event_timestamp",
    "metadata__card_number",
    "metadata__account_number",
)

_ENCODING = {
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in _HIGH_CARDINALITY_COLUMNS
    },
    # The default INT96 is encoded and decoded as a byte string, and has no statistics for row group skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def event_encoding(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply Parquet encoding settings tuned for events."""
    return default_settings(spark, _ENCODING)


def balanced_scan(spark: SparkSession, path: str) -> AbstractContextManager[None]:
    """Temporarily configure scans to split ``path`` by size into several tasks per core.

    By default, Spark adds a 4 MB open cost per file and targets one task per core. The files of a few
    high-volume dates then end up in a single straggler task while the other cores are idle.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(
        num_cores,
        min(
            num_cores * _TASKS_PER_CORE,
            files.size_in_bytes(spark, path) // _MIN_BYTES_PER_TASK,
        ),
    )
    settings = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.files.openCostInBytes": "256k",
    }
    return default_settings(spark, settings)
