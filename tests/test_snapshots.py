"""Tests that snapshot exports and metadata flattening are efficient and preserve rows at any column count."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from payloom.ingest import metadata
from payloom.session import default_settings
from payloom.sinks.event_table import export_snapshot, write_events
from tests.support import event, physical_plan

TIMESTAMP_TYPE_SETTING = "spark.sql.parquet.outputTimestampType"


def test_snapshot_export_spreads_skewed_days_across_tasks(spark, tmp_path):
    sparse_days = 40
    skewed_days = 4
    rows_per_skewed_day = 60_000
    row_id = F.col("id")
    total_rows = sparse_days + skewed_days * rows_per_skewed_day
    day = F.when(row_id < sparse_days, row_id).otherwise(
        sparse_days + row_id % skewed_days
    )
    events_df = spark.range(total_rows).select(
        F.sha2(row_id.cast("string"), 256).alias("event_id"),
        F.timestamp_seconds(day * 86_400).alias("event_timestamp"),
    )
    write_events(events_df, str(tmp_path / "events"))
    export_snapshot(spark, str(tmp_path / "events"), str(tmp_path / "snapshot"))
    rows_by_task = [
        pq.read_metadata(part_file).num_rows
        for part_file in (tmp_path / "snapshot").glob("part-*")
    ]
    assert sum(rows_by_task) == total_rows
    assert max(rows_by_task) <= rows_per_skewed_day + sparse_days


def test_timestamps_are_written_as_int64_by_default(spark, table, configure, tmp_path):
    configure({TIMESTAMP_TYPE_SETTING: "INT96"})
    spark.conf.unset(TIMESTAMP_TYPE_SETTING)
    write_events(table("payment_events", [event()]), str(tmp_path / "events"))
    export_snapshot(spark, str(tmp_path / "events"), str(tmp_path / "snapshot"))
    columns = [
        column
        for part_file in tmp_path.rglob("part-*")
        for column in pq.read_metadata(part_file).schema
    ]
    assert [
        column.physical_type for column in columns if column.name == "event_timestamp"
    ] == ["INT64"] * 2
    assert spark.conf.get(TIMESTAMP_TYPE_SETTING, None) is None


def test_default_settings_preserve_user_config_and_reset_on_exit(spark, configure):
    configure({TIMESTAMP_TYPE_SETTING: "INT96"})
    settings = {
        TIMESTAMP_TYPE_SETTING: "TIMESTAMP_MICROS",
        "spark.sql.files.minPartitionNum": "5",
    }
    with pytest.raises(InterruptedError), default_settings(spark, settings):
        assert [spark.conf.get(key) for key in settings] == ["INT96", "5"]
        raise InterruptedError
    assert [spark.conf.get(key, None) for key in settings] == ["INT96", None]


def test_flatten_and_unflatten_avoid_codegen_fallback_for_few_keys(spark, table):
    nested_df = metadata.unflatten(table("payment_events", [event()]))
    records_df = spark.range(2).select(
        F.create_map(F.col("id").cast("string"), F.lit("x")).alias("metadata")
    )
    for df in (nested_df, metadata.flatten(records_df)):
        assert not re.search("lambdafunction|from_json", physical_plan(df))


@pytest.mark.parametrize("further_keys", [0, 27, 28, 200])
def test_metadata_flatten_round_trip_for_any_key_count(spark, further_keys):
    values = {
        "a.b": "",
        "`": '"é\\',
        "": "007",
        "z": "null",
        **{f"k{n}": str(n) for n in range(further_keys)},
    }
    rows = [(0, {**values, "absent": None}), (1, {"z": "1"}), (2, {}), (3, None)]
    flat_df = metadata.flatten(
        spark.createDataFrame(rows, "id int, metadata map<string,string>")
    )
    assert flat_df.columns == [
        "id",
        *sorted(f"metadata__{key}" for key in [*values, "absent"]),
    ]
    assert dict(metadata.unflatten(flat_df).collect()) == {
        0: values,
        1: {"z": "1"},
        2: {},
        3: {},
    }
