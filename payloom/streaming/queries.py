"""Entry points that run the streaming jobs on a data directory until all available input is processed.

Each returns the job's stored output. When rerun with the same ``output_dir``, a job resumes from its
checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from payloom.ingest import messages
from payloom.ingest.feeds import read_feed_streams
from payloom.operators.projection import union_all
from payloom.plans.load import Destination
from payloom.schema import PAYMENT_FIELDS, TEXT, make_schema, metadata_columns
from payloom.sinks.dead_letters import read_dead_letters
from payloom.sinks.event_table import read_event_table
from payloom.sources import files
from payloom.sources.feeds import CARDS, TRANSFERS
from payloom.sources.tables import read_or_empty, stream_table
from payloom.streaming import ingest, live_tables, settlement
from payloom.streaming.live_tables import LiveTable
from payloom.workspace import output_path


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid feed lines to an event table, dead-letter the rest, and return the table."""
    destination = Destination.under(output_path(spark, output_dir, "feed_ingest"))
    ingest.await_ingest_and_export(
        spark,
        ingest.start_feed_ingest(read_feed_streams(spark, data_dir), destination),
        destination,
    )
    events = read_event_table(spark, destination.table, ingest.FEED_EVENT)
    return events.select("row_id", *PAYMENT_FIELDS, *metadata_columns(events.columns))


def stream_message_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load or dead-letter each message in the topic exactly once, and return every message with its outcome."""
    destination = Destination.under(output_path(spark, output_dir, "message_ingest"))
    topic = stream_table(spark, data_dir, "event_messages")
    ingest.await_ingest_and_export(
        spark, ingest.start_message_ingest(topic, destination), destination
    )
    loaded = read_event_table(
        spark, destination.table, ingest.MESSAGE_EVENT
    ).withColumn("error_codes", F.lit(""))
    rejected = read_dead_letters(
        spark,
        destination.dead_letters,
        make_schema(message_id=LongType(), error_codes=TEXT),
    )
    return union_all([loaded, rejected]).select(
        "message_id", messages.outcome().alias("outcome"), *PAYMENT_FIELDS
    )


def stream_drop_resent_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop exact duplicates from the card feed, retaining status changes and corrections."""
    job_dir = output_path(spark, output_dir, "distinct_card_lines")
    ingest.start_feed_deduplication(
        stream_table(spark, data_dir, CARDS.table), CARDS, job_dir
    ).awaitTermination()
    lines = read_or_empty(
        spark,
        files.join(job_dir, "lines"),
        make_schema(**dict.fromkeys(CARDS.columns, TEXT)),
    )
    return lines.select(*CARDS.columns)


def stream_daily_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate daily volume by payment type and currency from the raw feeds."""
    path = output_path(spark, output_dir, "live_daily_volume")
    return _refresh_live_table(
        live_tables.DAILY_VOLUME, read_feed_streams(spark, data_dir), path
    )


def stream_failure_rate_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each source's failure rate over sliding one-hour windows and flag outages."""
    path = output_path(spark, output_dir, "failure_rate_windows")
    return _refresh_live_table(
        live_tables.FAILURE_RATE_WINDOWS,
        stream_table(spark, data_dir, "payment_events"),
        path,
    )


def stream_latest_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each payment's latest status as feed lines arrive."""
    path = output_path(spark, output_dir, "latest_status")
    return _refresh_live_table(
        live_tables.LATEST_STATUS, read_feed_streams(spark, data_dir), path
    )


def stream_dead_letter_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rejected lines per feed and arrival hour, and flag hours with a high rejection rate."""
    path = output_path(spark, output_dir, "dead_letter_alerts")
    return _refresh_live_table(
        live_tables.DEAD_LETTER_ALERTS, read_feed_streams(spark, data_dir), path
    )


def _refresh_live_table(table: LiveTable, stream: DataFrame, path: str) -> DataFrame:
    table.start(stream, path).awaitTermination()
    return table.read(stream.sparkSession, path)


def stream_cross_product_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find customers who are active in multiple products, and when they first used a second one."""
    path = output_path(spark, output_dir, "cross_product_customers")
    return _refresh_live_table(
        live_tables.CROSS_PRODUCT_CUSTOMERS,
        stream_table(spark, data_dir, "payment_events"),
        path,
    )


def stream_transfer_settlement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each pending transfer to its outcome, flagging those not settled within a day."""
    job_dir = output_path(spark, output_dir, "transfer_settlement")
    settlement.start_settlement(
        stream_table(spark, data_dir, TRANSFERS.table), job_dir
    ).awaitTermination()
    return settlement.read_settlements(spark, job_dir)
