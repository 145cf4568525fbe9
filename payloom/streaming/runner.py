"""Shared helpers for building and starting streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payloom.session import default_settings
from payloom.sources import files

_CHECKPOINT = "_checkpoint"

# State grows with the number of payments, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its ID, resuming from the checkpoint in ``job_dir``.

    With an ``interval`` such as ``"1 minute"``, the query runs indefinitely. Without one, it processes all
    available data and stops. After a failure, the last batch is replayed with the same ID.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with default_settings(stream.sparkSession, _stream_settings(stream.sparkSession)):
        return writer.option(
            "checkpointLocation", files.join(job_dir, _CHECKPOINT)
        ).start()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default settings for a streaming query, which copies the session config when it starts."""
    settings = dict(_STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and Spark's default would open 200 state stores on one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


def batch_name(spark: SparkSession, prefix: str, job_dir: str, batch_id: int) -> str:
    """Return a name for a batch of the job in ``job_dir`` that is stable across restarts and unique across jobs."""
    query_id = files.read_json(spark, files.join(job_dir, _CHECKPOINT, "metadata"))[
        "id"
    ]
    return f"{prefix}-{query_id}-{batch_id}"


def batch_partition_path(path: str, batch_id: int) -> str:
    """Return a batch's partition path in an append-only table. A replayed batch overwrites its own partition."""
    return files.join(path, f"batch_id={batch_id}")


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], num_salts: int = 256
) -> DataFrame:
    """Keep the first row for each key in a stream, no matter how late its duplicates arrive.

    Streaming deduplication shuffles all rows with the same key to one task. A salted first stage spreads a hot
    key across many tasks, so at most ``num_salts`` rows per key ever reach the second stage.
    """
    salted = stream.withColumn("salt", F.spark_partition_id() % num_salts)
    return (
        salted.dropDuplicates([*keys, "salt"]).drop("salt").dropDuplicates(list(keys))
    )
