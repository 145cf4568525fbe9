"""Tests for keyed upserts, schema evolution, text exports and intermediate storage."""

import csv
import random
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from payloom import workspace
from payloom.errors import (
    JobError,
    NotStoredError,
    SchemaConflictError,
    UnsafeOutputError,
)
from payloom.operators.components import connected_components
from payloom.operators.pagerank import pagerank
from payloom.sinks import exports
from payloom.sinks.event_table import (
    append_once,
    read_event_table,
    table_schema,
    write_events,
)
from payloom.sinks.keyed_table import KeyedTable
from payloom.sources import files
from tests.support import assert_same_rows, assert_same_table, at, event, tuples_of


def test_upserts_match_reference_dict_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    expected = {}
    for version in range(6):
        key = F.nullif(F.col("id") % 5, F.lit(0)).alias("key")
        updates_df = spark.range(version, version + 2, numPartitions=1).select(
            key, F.lit(version).alias("value")
        )
        previous_state = dict(expected)
        expected |= dict(updates_df.collect())
        for _ in range(1 + version % 2):
            table.upsert(updates_df, version)
        assert_same_rows(tuples_of(table.read()), list(expected.items()))
        assert (
            dict(table.read(before=version, schema=updates_df.schema).collect())
            == previous_state
        )

    assert [Path(path).name.lstrip("0") for path in table.superseded()][-2:] == [
        "3-changes",
        "4-changes",
    ]
    with pytest.raises(ValueError, match="cannot go back"):
        table.upsert(updates_df, 3)


def test_upsert_with_truncated_commit_marker_is_ignored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    with pytest.raises(NotStoredError):
        table.read()
    table.upsert(spark.range(1), 0)
    uncommitted_dir = tmp_path / f"{1:020d}-changes"
    spark.range(5).write.parquet(str(uncommitted_dir))
    (uncommitted_dir / "_receipt.json").write_text('{"size": 1')
    assert (table.latest_version(), table.read().count()) == (0, 1)
    table.upsert(spark.range(2), 1)
    assert (table.latest_version(), table.read().count()) == (1, 2)


def make_timestamped_df(spark, select_list):
    return spark.sql(
        f"select {select_list}, timestamp '2025-03-01 12:00:00Z' as event_timestamp"
    )


def test_schema_evolution_adds_columns_and_rejects_conflicts_before_writing(
    spark, tmp_path
):
    write_events(
        make_timestamped_df(spark, "1 as id, 'a' as name"),
        str(tmp_path),
        "append",
        "first",
    )
    write_events(
        make_timestamped_df(spark, "array(1.5) as sizes, 2 as id"),
        str(tmp_path),
        "append",
        "second",
    )
    assert table_schema(spark, str(tmp_path)).added_by == {"sizes": "second"}
    paths_before = set(tmp_path.rglob("*"))
    for conflicting_column in ("'3' as id", "3 as ID"):
        with pytest.raises(SchemaConflictError):
            write_events(
                make_timestamped_df(spark, conflicting_column), str(tmp_path), "append"
            )
    assert set(tmp_path.rglob("*")) == paths_before
    stored_df = read_event_table(spark, str(tmp_path))
    assert tuples_of(stored_df, "id", "name", "sizes") == [
        (1, "a", None),
        (2, None, [1.5]),
    ]


def test_append_rejects_table_with_different_partitioning(spark, tmp_path):
    make_timestamped_df(spark, "1 as batch_id").write.partitionBy("batch_id").parquet(
        str(tmp_path / "other")
    )
    with pytest.raises(UnsafeOutputError, match="batch_id=1"):
        write_events(
            make_timestamped_df(spark, "1 as id"), str(tmp_path / "other"), "append"
        )


def test_append_once_is_idempotent_after_interrupted_file_move(
    spark, table, tmp_path, monkeypatch
):
    events_df = table("payment_events", [event(), event(event_timestamp=at(days=1))])
    move = files.move_contents

    def move_then_fail(*args):
        move(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move_contents", move_then_fail)
        append_once(events_df, str(tmp_path), "batch")
    for load_id, expected_count in (("batch", 2), ("batch", 2), ("another", 4)):
        append_once(events_df, str(tmp_path), load_id)
        assert spark.read.parquet(str(tmp_path)).count() == expected_count


def test_csv_export_round_trip_is_lossless(spark, table, tmp_path):
    # Generate random notes from every character that CSV treats specially.
    rng, tokens = random.Random(3), [*'a ,"\\\n\r\t#\0é🎁', "\r\n", '""', "null", "007"]
    notes = ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(1500)] + [
        "x\n" * 20_000
    ]
    rows = [event(event_id=note, metadata__reference_note=note[::-1]) for note in notes]
    rows.append(
        event(
            amount="99999999999999.9999",
            event_timestamp=datetime(1500, 1, 1, 0, 0, 0, 1, timezone.utc),
        )
    )
    events_df = table("payment_events", rows)
    for _ in range(2):
        exports.write_csv(events_df, str(tmp_path))
    assert_same_table(
        exports.read_csv(spark, str(tmp_path), events_df.schema), events_df.fillna("")
    )

    (part_file,) = tmp_path.glob("part-*")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        assert [record["event_id"] for record in csv.DictReader(csv_file)] == [
            row["event_id"] for row in rows
        ]


def test_json_file_round_trip(spark, tmp_path):
    path = files.join(tmp_path, "deep", "report.json")
    assert files.read_json(spark, path) is None
    files.write_json(spark, path, {"name": "Café"})
    assert files.read_json(spark, path) == {"name": "Café"}


def make_stub_session(master, checkpoint_dir):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=spark_context
    )


def test_shared_root_uses_checkpoint_dir_and_requires_it_on_cluster():
    assert (
        workspace.shared_root(make_stub_session("yarn", "hdfs:///work"))
        == "hdfs:///work"
    )
    assert Path(workspace.shared_root(make_stub_session("local[2]", None))).is_dir()
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        workspace.shared_root(make_stub_session("yarn", None))


def test_intermediate_tables_are_deleted_when_no_longer_needed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(tmp_path))
    with pytest.raises(InterruptedError), workspace.working_tables():
        workspace.run_concurrently(
            spark, lambda: workspace.materialize(spark.range(1), "numbers")
        )
        raise InterruptedError
    assert not list(tmp_path.iterdir())

    edges_df = spark.range(4).selectExpr("id", "id + 1")
    assert [
        df.count()
        for df in (connected_components(edges_df), pagerank(edges_df, iterations=2))
    ] == [5, 5]
    assert len(list(tmp_path.iterdir())) == 2
    with pytest.raises(KeyError):
        workspace.release(edges_df)
