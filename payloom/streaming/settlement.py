"""Match pending transfers to their outcomes, regardless of arrival order.

The stream keeps fixed-size state per transfer: its first pending time, first outcome and last outcome time.
This is enough unless outcomes landed both before and after the transfer became pending. For that rare case, all
outcomes are also appended to a log partitioned by day, and each batch reads only the partitions it needs.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from payloom.functions.text import is_non_empty, recode
from payloom.functions.times import MICROS_PER_HOUR, utc_date
from payloom.operators.projection import union_all
from payloom.operators.salting import salted_lookup
from payloom.schema import TEXT, make_schema
from payloom.sinks.keyed_table import KeyedTable
from payloom.sources import files
from payloom.sources.feeds import TRANSFERS
from payloom.streaming.runner import start_foreach_batch
from payloom.workspace import materialize_with_metrics, release

_TIMESTAMP = TimestampType()
_TRANSFER_SCHEMA = make_schema(
    transfer_id=TEXT,
    pending_at=_TIMESTAMP,
    due_at=_TIMESTAMP,
    settled_at=_TIMESTAMP,
    outcome=TEXT,
)


def start_settlement(
    lines: DataFrame, folder: str, interval: str | None = None, hours: int = 24
) -> StreamingQuery:
    """Start a query that tracks the outcome of every pending transfer in a stream of raw transfer lines.

    The outcome is ``completed`` or ``failed`` if a line with that status landed within ``hours`` of the first pending
    line. Otherwise it is ``waiting``, and becomes ``overdue`` once the feed's latest ``landed_at`` passes the deadline.
    """
    spark = lines.sparkSession
    log_path = files.join(folder, "outcome_log")
    status = F.when(
        is_non_empty("transfer_id"), recode(F.col("state"), TRANSFERS.statuses)
    )
    outcome = F.when(
        status != "pending", F.struct("landed_at", "row_id", status.alias("status"))
    )
    transfers = lines.groupBy("transfer_id").agg(
        F.min(F.when(status == "pending", F.col("landed_at"))).alias("pending_at"),
        F.min(outcome).alias("first"),
        F.max(outcome["landed_at"]).alias("last_outcome_at"),
        F.max("landed_at").alias("seen_at"),
    )
    outcomes = lines.select("transfer_id", outcome.alias("logged")).filter(
        F.isnotnull("logged")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ambiguous_days = F.collect_set(
            F.when(_is_outcome_ambiguous(), _epoch_day("pending_at"))
        )
        changes, metrics = materialize_with_metrics(
            batch, "transfers", now=F.unix_micros(F.max("seen_at")), days=ambiguous_days
        )
        log_entries = changes.filter(F.isnotnull("logged")).select(*outcomes.columns)
        log_entries.withColumn("day", _epoch_day("logged.landed_at")).write.partitionBy(
            "day"
        ).parquet(log_path, "append")

        days = {
            day + offset
            for day in metrics["days"]
            for offset in range(ceil(hours / 24) + 1)
        }
        partition_paths = [
            path
            for day in days
            if files.exists(spark, path := files.join(log_path, f"day={day}"))
        ]
        pending = changes.filter(F.isnotnull("pending_at"))
        if partition_paths:
            pending = _with_first_later_outcome(
                pending, spark.read.schema(log_entries.schema).parquet(*partition_paths)
            )
        _advance_watermark(spark, folder, batch_id, metrics["now"])
        _transfer_table(spark, folder).upsert(
            _resolve_settlement(pending, hours), batch_id
        )
        release(changes)

    return start_foreach_batch(
        union_all([transfers, outcomes]),
        write_batch,
        folder,
        interval,
        output_mode="update",
    )


def read_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Read the outcomes as of the last completed batch, using its stored watermark to flag overdue transfers."""
    table = _transfer_table(spark, folder)
    watermark = files.read_json(spark, _watermark_path(folder, table.latest_version()))
    unsettled_status = F.when(
        F.unix_micros("due_at") < F.lit(watermark), "overdue"
    ).otherwise("waiting")
    return (
        table.read(schema=_TRANSFER_SCHEMA)
        .withColumn("outcome", F.coalesce("outcome", unsettled_status))
        .drop("due_at")
    )


def _is_outcome_ambiguous() -> Column:
    return (F.col("first.landed_at") < F.col("pending_at")) & (
        F.col("pending_at") <= F.col("last_outcome_at")
    )


def _with_first_later_outcome(pending: DataFrame, outcome_log: DataFrame) -> DataFrame:
    """Look up each ambiguous transfer's first outcome at or after ``pending_at``. The log may contain duplicates."""
    ambiguous = pending.filter(_is_outcome_ambiguous()).select(
        "transfer_id", "pending_at"
    )
    later_outcomes = salted_lookup(
        outcome_log, ambiguous, ["transfer_id"], ["logged"], "inner"
    ).filter("logged.landed_at >= pending_at")
    first_outcomes = later_outcomes.groupBy("transfer_id").agg(
        F.min("logged").alias("found")
    )
    return pending.join(first_outcomes, "transfer_id", "left").withColumn(
        "first", F.coalesce("found", "first")
    )


def _resolve_settlement(pending: DataFrame, hours: int) -> DataFrame:
    due_at = F.timestamp_micros(F.unix_micros("pending_at") + hours * MICROS_PER_HOUR)
    settlement = F.when(
        F.col("first.landed_at").between(F.col("pending_at"), due_at), F.col("first")
    )
    return pending.select(
        "transfer_id",
        "pending_at",
        due_at.alias("due_at"),
        settlement["landed_at"].alias("settled_at"),
        settlement["status"].alias("outcome"),
    )


def _advance_watermark(
    spark: SparkSession, folder: str, batch_id: int, latest: int | None
) -> None:
    """Persist the high watermark: the maximum ``landed_at`` up to and including this batch, in microseconds."""
    previous = files.read_json(spark, _watermark_path(folder, batch_id - 1))
    watermark = max(
        (time for time in (latest, previous) if time is not None), default=None
    )
    files.write_json(spark, _watermark_path(folder, batch_id), watermark)


def _watermark_path(folder: str, batch_id: int | None) -> str:
    return files.join(folder, "clock", f"{batch_id}.json")


def _epoch_day(time: str) -> Column:
    return F.unix_date(utc_date(time))


def _transfer_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, files.join(folder, "outcomes"), ("transfer_id",))
