"""Tests that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import os
import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from payloom.crosscheck import statement
from payloom.ingest import messages
from payloom.ingest.contracts import is_valid
from payloom.schema import PAYMENT_FIELDS
from payloom.sinks.dead_letters import read_dead_letters
from payloom.sources import files
from payloom.sources.tables import read_table, stream_table
from payloom.streaming import live_tables, queries, settlement
from tests.support import (
    add_rows,
    assert_same_table,
    at,
    event,
    run_sql,
    sample_data,
    transfer,
    transfer_line,
    tuples_of,
)

TABLES = ("card_feed", "transfer_feed", "bill_feed", "event_messages", "payment_events")


@pytest.fixture
def run_roughly(spark, tmp_path, monkeypatch, configure):
    """Return a runner that feeds a streaming job the sample data in three shuffled chunks.

    The job is made to fail once, after writing a micro-batch but before committing it to the checkpoint.
    The last chunk simulates a backlog: its files' modification times are a month older than the others.
    """
    configure({"spark.sql.shuffle.partitions": "3"})
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("killed")

        return original_foreach_batch(writer, write_then_fail)

    def run(query):
        for chunk_index in range(3):
            for name in TABLES:
                arrow_table = pq.read_table(f"{sample_data('sf0.01')}/{name}.parquet")
                shuffled_indices = random.Random(0).sample(
                    range(len(arrow_table)), len(arrow_table)
                )
                add_rows(
                    tmp_path / "in",
                    name,
                    arrow_table.take(shuffled_indices[chunk_index::3]),
                )
                if chunk_index == 2:
                    os.utime(
                        max((tmp_path / "in").glob(f"{name}.parquet/*")),
                        (0, time.time() - 30 * 86_400),
                    )
            if chunk_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="killed"
                ):
                    patch.setattr(
                        DataStreamWriter, "foreachBatch", failing_foreach_batch
                    )
                    query(spark, str(tmp_path / "in"), str(tmp_path / "out"))
            else:
                result_df = query(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        return result_df

    return run


@pytest.mark.parametrize(
    "name",
    [
        "stream_daily_volume",
        "stream_failure_rate_windows",
        "stream_drop_resent_payments",
        "stream_latest_status",
        "stream_cross_product_customers",
        "stream_dead_letter_alerts",
        "stream_transfer_settlement",
    ],
)
def test_stream_matches_batch_reference_sql(run_roughly, name):
    expected = run_sql(statement(f"streaming/{name}"), sample_data("sf0.01"))
    assert_same_table(run_roughly(getattr(queries, name)), expected)


def test_feed_lines_are_written_exactly_once_as_events_or_dead_letters(
    spark, run_roughly, tmp_path
):
    events_df = run_roughly(queries.stream_feed_ingest)
    assert_same_table(
        events_df,
        run_sql(statement("streaming/stream_feed_ingest"), sample_data("sf0.01")),
    )
    dead_letters_df = read_dead_letters(
        spark, str(tmp_path / "out/feed_ingest/dead_letters")
    ).drop("record")
    assert_same_table(
        dead_letters_df,
        run_sql(statement("ingest/rejected_lines"), sample_data("sf0.01")),
    )


def test_messages_are_processed_exactly_once_despite_redelivery(
    spark, run_roughly, tmp_path
):
    messages_df = read_table(spark, sample_data("sf0.01"), "event_messages").distinct()
    cols = [F.when(is_valid(), F.col(name)).alias(name) for name in PAYMENT_FIELDS]
    expected = messages.validate_messages(messages_df).select(
        "message_id", messages.outcome().alias("outcome"), *cols
    )
    assert_same_table(run_roughly(queries.stream_message_ingest), expected)

    dead_letters_df = spark.read.json(
        str(tmp_path / "out/message_ingest/dead_letters")
    ).join(messages_df, "message_id")
    assert (
        dead_letters_df.count() > 0
        and dead_letters_df.filter("record is distinct from payload").count() == 0
    )


def test_settlement_outcomes_are_updated_as_lines_arrive(spark, tmp_path):
    def ingest_lines(*lines):
        rows = [
            transfer_line(transfer_id=key, state=state, landed_at=at(hours=hour))
            for key, state, hour in lines
        ]
        result_df = queries.stream_transfer_settlement(
            spark, add_rows(tmp_path, "transfer_feed", rows), str(tmp_path)
        )
        return dict(tuples_of(result_df, "transfer_id", "outcome"))

    assert ingest_lines(
        ("a", "PROCESSING", 10),
        ("b", "FAILED", 5),
        ("b", "COMPLETED", 5),
        ("b", "PROCESSING", 10),
    ) == {
        "a": "waiting",
        "b": "waiting",
    }
    assert ingest_lines(("a", "COMPLETED", 34)) == {"a": "completed", "b": "waiting"}
    assert ingest_lines((None, "noise", 35)) == {"a": "completed", "b": "overdue"}
    assert ingest_lines(("a", "PROCESSING", 9), ("b", "PROCESSING", 5)) == {
        "a": "overdue",
        "b": "failed",
    }
    ingest_lines(("c", "FAILED", 1), ("c", "COMPLETED", 30), ("c", "FAILED", 31))
    assert ingest_lines(("c", "PROCESSING", 20))["c"] == "completed"


@pytest.mark.parametrize(
    "query",
    [queries.stream_transfer_settlement, queries.stream_cross_product_customers],
)
def test_files_read_and_listed_per_batch_stay_constant_as_history_grows(
    spark, configure, tmp_path, monkeypatch, query
):
    configure({"spark.sql.shuffle.partitions": "1"})
    file_counts = []
    original_parquet = DataFrameReader.parquet
    original_names_in = files.names_in

    def spy_parquet(*args, **kwargs):
        file_counts[-1] += len((df := original_parquet(*args, **kwargs)).inputFiles())
        return df

    def spy_names_in(*args):
        file_counts[-1] += len(names := original_names_in(*args))
        return names

    monkeypatch.setattr(DataFrameReader, "parquet", spy_parquet)
    monkeypatch.setattr(files, "names_in", spy_names_in)
    monkeypatch.setattr(live_tables.LiveTable, "read", lambda *_: None)
    monkeypatch.setattr(settlement, "read_settlements", lambda *_: None)
    for week in range(5):
        lines = [
            transfer_line(
                transfer_id=str(week), state=state, landed_at=at(weeks=week, hours=hour)
            )
            for hour, state in enumerate(["FAILED", "PROCESSING", "COMPLETED"])
        ]
        add_rows(tmp_path, "transfer_feed", lines)
        add_rows(
            tmp_path,
            "payment_events",
            [event(customer_id=str(week)), transfer(str(week), "bo")],
        )
        file_counts.append(0)
        query(spark, str(tmp_path), str(tmp_path / "out"))
    assert len(set(file_counts[1:])) == 1


def test_processing_time_trigger_keeps_job_running_and_preserves_session_config(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    path = str(tmp_path / "windows")
    stream_df = stream_table(
        spark, add_rows(tmp_path, "payment_events", [event()]), "payment_events"
    )
    streaming_query = live_tables.FAILURE_RATE_WINDOWS.start(
        stream_df, path, interval="100 milliseconds"
    )
    try:
        streaming_query.processAllAvailable()
        add_rows(tmp_path / "staging", "payment_events", [event(status="failed")] * 3)
        (staged_file,) = (tmp_path / "staging").rglob("part-*")
        (tmp_path / "payment_events.parquet" / staged_file.name).hardlink_to(
            staged_file
        )
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    windows_df = live_tables.FAILURE_RATE_WINDOWS.read(spark, path)
    assert tuples_of(windows_df, "total", "failed", "alert") == [(4, 3, True)] * 4
    assert spark.conf.getAll == original_conf
