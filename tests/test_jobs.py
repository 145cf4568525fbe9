"""Tests for batch job outputs, failure handling, crash recovery and idempotency."""

import csv
import io
import json
import random
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from payloom.crosscheck import statement
from payloom.errors import (
    FeedError,
    RejectedRowsError,
    StageOrderError,
    UnsafeOutputError,
)
from payloom.functions.csv_text import split_csv_cells
from payloom.ingest import feeds
from payloom.ingest.queries import feed_dead_letters
from payloom.plans import (
    daily_run,
    incremental,
    landed_files,
    queries,
    repair,
    volume_summary,
)
from payloom.plans.daily_run import STAGES, DailyRun
from payloom.plans.load import Destination, load_csv_feeds, load_feeds, load_records
from payloom.plans.merge import CurrentPayments
from payloom.plans.reporting import read_summary
from payloom.plans.volume_summary import VolumeSummary
from payloom.sinks.dead_letters import read_dead_letters, read_rejected_lines
from payloom.sinks.event_table import read_event_table, write_events
from payloom.sources import files
from payloom.sources.csv_feeds import read_csv_records
from payloom.sources.feeds import BILLS, CARDS, FEEDS, TRANSFERS
from payloom.sources.tables import read_files
from tests.support import (
    add_rows,
    as_csv,
    assert_same_rows,
    assert_same_table,
    at,
    bill_line,
    card_line,
    write_feed_files,
    event,
    record,
    rows_of,
    run_sql,
    sample_data,
    transfer_line,
    tuples_of,
)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def stop(*_arguments, **_options):
    raise SimulatedCrash


def stored_files(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


@pytest.fixture
def destination(tmp_path):
    return Destination.under(tmp_path / "out")


@pytest.fixture
def load(spark, tmp_path, destination):
    return partial(
        load_csv_feeds,
        spark,
        tmp_path / "in",
        destination.output_dir,
        destination.table,
    )


@pytest.fixture
def cards(table):
    return lambda *lines: feeds.align_feed(table("card_feed", list(lines)), CARDS)


@pytest.fixture
def files_read(monkeypatch):
    """Track the input files read by the ledger-based jobs."""
    read_paths = set()

    def read_files_spy(spark, paths, schema):
        read_paths.update(paths)
        return read_files(spark, paths, schema)

    for job in (incremental, volume_summary):
        monkeypatch.setattr(job, "read_files", read_files_spy)
    return read_paths


def test_csv_load_of_sample_feeds_matches_sql_reference(
    spark, tmp_path, destination, load
):
    data_dir = sample_data("sf0.01")
    lines = [
        pq.read_table(f"{data_dir}/{feed.table}.parquet").to_pylist() for feed in FEEDS
    ]
    write_feed_files(tmp_path / "in", *lines)
    stats = load()

    snapshot = spark.read.parquet(destination.snapshot)
    assert_same_table(
        snapshot.drop("event_id", "loaded_at"),
        run_sql(statement("plans/loaded_feed_events"), data_dir),
    )
    assert snapshot.select("event_id").distinct().count() == snapshot.distinct().count()
    assert (stats.total, stats.valid) == (sum(map(len, lines)), snapshot.count())
    assert (
        stats.errors
        == stats.total - stats.valid
        == read_dead_letters(spark, destination.dead_letters).count()
    )
    assert json.loads(Path(destination.path("load_report.json")).read_text())[
        "timestamp"
    ].endswith("+00:00")


def test_subsequent_loads_overwrite_append_or_skip_table_write(
    spark, tmp_path, destination, load
):
    def read_state():
        snapshot = spark.read.parquet(destination.snapshot)
        assert_same_table(
            read_event_table(spark, destination.table).drop("event_date"), snapshot
        )
        dead_letters = read_dead_letters(spark, destination.dead_letters)
        return [
            "".join(name for (name,) in tuples_of(df, "source_event_id"))
            for df in (snapshot, dead_letters)
        ]

    write_feed_files(
        tmp_path / "in",
        [
            card_line(txn_id="a", txn_timestamp="2024-01-01"),
            card_line(txn_id="x", txn_amount="?"),
        ],
    )
    load()
    assert read_state() == ["a", "x"]
    write_feed_files(tmp_path / "in", bills=[bill_line(payment_id="b")])
    load()
    assert read_state() == ["b", ""]
    load(mode="append")
    assert read_state() == ["bb", ""]

    files_before = stored_files(destination.table) | stored_files(destination.snapshot)
    write_feed_files(tmp_path / "in", [card_line(txn_id="y", txn_status="?")])
    assert load().valid == 0
    assert read_state() == ["bb", "y"]
    assert files_before == stored_files(destination.table) | stored_files(
        destination.snapshot
    )


def test_unreadable_input_or_strict_mode_rejection_writes_nothing(
    tmp_path, destination, load
):
    input_dir = tmp_path / "in"
    with pytest.raises(FeedError, match="cards feed is missing"):
        load()
    write_feed_files(input_dir, [card_line(), card_line(txn_amount="-1")])
    with pytest.raises(RejectedRowsError, match="negative_amount"):
        load(strict=True)
    (input_dir / BILLS.file_name).write_text(
        as_csv([bill_line()], BILLS.columns).replace("user_id", "USER_ID")
    )
    with pytest.raises(FeedError, match="lacks user_id"):
        load()
    (input_dir / BILLS.file_name).write_text("")
    with pytest.raises(FeedError, match="lacks payment_id"):
        load()
    assert not Path(destination.output_dir).exists()


def test_each_part_file_is_parsed_with_its_own_header(
    spark, tmp_path, destination, load
):
    def write_part_files(*header_transforms):
        for feed in FEEDS:
            feed_dir = tmp_path / "in" / feed.file_name
            feed_dir.mkdir(parents=True, exist_ok=True)
            for index, transform in enumerate(header_transforms):
                (feed_dir / f"{index}.csv").write_text(
                    as_csv([card_line()], transform(feed.columns))
                )

    write_part_files(list, lambda columns: list(columns)[1:])
    with pytest.raises(FeedError, match="1.csv lacks"):
        load()
    assert not Path(destination.output_dir).exists()
    write_part_files(list, sorted)
    assert load().valid == 2
    snapshot = spark.read.parquet(destination.snapshot)
    assert (
        tuples_of(snapshot, "customer_id", "payment_method") == [("ann", "debit")] * 2
    )


def test_multiline_csv_split_across_tasks_matches_python_csv_reader(
    spark, configure, tmp_path
):
    # Generate random text from all CSV special characters so that blocks start in every parser state.
    rng = random.Random(5)
    content = "".join(
        rng.choices(["ab", ",", ",", '"', '""', ',"', "\n", "\n", "\r\n"], k=12_000)
    )
    content += 'a"\n"' + "over many blocks\n" * 200 + '"\nlast'
    (tmp_path / "large.csv").write_bytes(content.encode())
    configure({"spark.sql.files.maxPartitionBytes": "900"})
    _, records = read_csv_records(spark, {"cards": str(tmp_path / "large.csv")})
    configure({"spark.sql.files.maxPartitionBytes": "128m"})

    actual = tuples_of(records.select("position.*", split_csv_cells(F.col("line"))))
    assert len({block for block, _, _ in actual}) > 15
    assert [cells for _, _, cells in actual] == [
        row for row in csv.reader(io.StringIO(content, newline="")) if row
    ]


def test_mixed_line_endings_are_supported(spark, tmp_path, destination, load):
    write_feed_files(tmp_path / "in")
    header, line = as_csv([card_line()], CARDS.columns).splitlines()
    (tmp_path / "in" / CARDS.file_name).write_bytes(
        f"{header}\n{line}\r\n{line}\n".encode()
    )
    load()
    assert (
        tuples_of(spark.read.parquet(destination.snapshot), "metadata__mcc_code")
        == [("0780",)] * 2
    )


def test_load_evaluates_input_once(spark, cards, destination):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda text: read_count.add(1) or text).asNondeterministic()
    lines = cards(card_line(), card_line(txn_amount="?"))
    load_feeds(lines.withColumn("raw_amount", counting_udf("raw_amount")), destination)
    assert read_count.value == 2


def test_failed_overwrite_leaves_existing_table_readable(spark, table, destination):
    write_events(table("payment_events", [event(event_id="old")]), destination.table)
    new_events = table("payment_events", [event(), event(event_timestamp=at(days=1))])
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        write_events(
            new_events.withColumn("status", F.raise_error("lost").cast("string")),
            destination.table,
        )
    assert tuples_of(read_event_table(spark, destination.table), "event_id") == [
        ("old",)
    ]


@pytest.mark.parametrize("multiline", [True, False])
def test_ragged_rows_are_rejected_when_header_has_extra_columns(
    spark, tmp_path, destination, load, multiline
):
    write_feed_files(tmp_path / "in")
    header, line = as_csv(
        [card_line(channel="web")], [*CARDS.columns, "channel"]
    ).splitlines()
    content = "\n".join([header, line, line + ",x", "", line.removesuffix(",web")])
    (tmp_path / "in" / CARDS.file_name).write_text(content)
    stats = load(multiline=multiline)
    assert (stats.total, stats.valid) == (3, 1)
    dead_letters = tuples_of(
        read_rejected_lines(spark, destination.dead_letters),
        "error_codes",
        "line",
        "file",
    )
    assert [row[:2] for row in dead_letters] == [
        ("ragged_row", line[:-4]),
        ("ragged_row", line + ",x"),
    ]
    assert all(row[2].endswith(CARDS.file_name) for row in dead_letters)


def test_irregular_headers_and_multiline_cells_are_parsed(
    spark, tmp_path, destination, load
):
    write_feed_files(tmp_path / "in")
    notes = [
        "one\r\ntwo",
        "one\ntwo",
        "one\rtwo",
        "",
        "plain ",
        ' back\\slash, "quoted" ',
    ]
    lines = [transfer_line(reference_note=note) for note in notes]
    content = as_csv(lines, ["", "STATE", "overridden", *TRANSFERS.columns]).replace(
        "overridden", "ccy"
    )
    (tmp_path / "in" / TRANSFERS.file_name).write_bytes(
        f"{content}\r\n".encode("utf-8-sig")
    )
    load(strict=True)
    stored = tuples_of(
        spark.read.parquet(destination.snapshot), "metadata__reference_note", "currency"
    )
    assert stored == [(note, "USD") for note in sorted(notes)]


def test_load_never_overwrites_input_or_unrelated_files(spark, tmp_path):
    input_dir = write_feed_files(tmp_path / "in", [card_line()])
    with pytest.raises(UnsafeOutputError):
        load_csv_feeds(spark, input_dir, tmp_path / "out", table=input_dir)
    (tmp_path / "home").mkdir()
    (tmp_path / "home" / "letter.txt").write_text("keep me")
    with pytest.raises(UnsafeOutputError):
        load_csv_feeds(spark, input_dir, tmp_path / "out", table=str(tmp_path / "home"))
    assert (tmp_path / "home" / "letter.txt").read_text() == "keep me"


def test_dead_letters_preserve_raw_values(spark, tmp_path):
    line = transfer_line(
        amount=" 1,5 ", ccy="sar\n", sender_id=None, reference_note='a "b"\\\n🎁'
    )
    for feed in FEEDS:
        add_rows(tmp_path, feed.table, [line] if feed is TRANSFERS else [])
    (dead_letter,) = rows_of(feed_dead_letters(spark, str(tmp_path)))
    assert json.loads(dead_letter["record"]) == {
        name: line[name] or "" for name in TRANSFERS.columns
    }


@pytest.mark.parametrize(
    ("column", "value"), [("metadata", [("till", "4")]), ("metadata__till", "4")]
)
def test_every_record_is_loaded_or_dead_lettered(
    spark, table, destination, column, value
):
    records = table("event_records", [record(), record(record_id=0, schema_version=7)])
    stats = load_records(records, destination, flatten=column != "metadata")
    assert (stats.total, stats.valid, stats.errors) == (2, 1, 1)
    assert tuples_of(spark.read.parquet(destination.table), column) == [(value,)]
    assert tuples_of(
        spark.read.json(destination.dead_letters), "record_id", "error_codes"
    ) == [(0, "unknown_version")]


def test_archive_migration_ignores_declared_schema_version(spark, tmp_path):
    rows = [
        event(event_id=str(version), schema_version=version, currency="usd")
        for version in (0, 1, 2, None)
    ]
    rows += [event(amount=-1), event(amount=-1, status="lost")]
    migrated = queries.migrate_v1_to_v2(
        spark, add_rows(tmp_path, "legacy_events", rows), str(tmp_path / "out")
    )
    actual = tuples_of(migrated, "event_id", "currency", "metadata", "schema_version")
    assert actual == [
        (event_id, "USD", "{}", 2) for event_id in ("0", "1", "2", "None")
    ]
    dead_letters = read_dead_letters(
        spark, str(tmp_path / "out" / "migrated_archive" / "dead_letters")
    )
    assert tuples_of(dead_letters, "error_codes") == [
        ("bad_enum:status",),
        ("negative_amount",),
    ]


def test_daily_run_is_resumable_and_idempotent(
    spark, tmp_path, destination, monkeypatch
):
    input_dir = write_feed_files(
        tmp_path / "in", [card_line(), card_line(txn_amount="")], [transfer_line()]
    )
    run = DailyRun(spark, input_dir, destination, "2025-03-02")
    with pytest.raises(StageOrderError):
        run.run_stage("load")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(daily_run, "write_outputs", stop)
        run.run()
    assert list(run.finished()) == ["extract", "validate"]

    staged_files = stored_files(destination.path("runs"))
    DailyRun(spark, input_dir, destination, "2025-03-02").run()
    assert stored_files(destination.path("runs")) == staged_files
    summary = tuples_of(read_summary(spark, destination.output_dir))
    assert summary == [
        ("cross_product_customers", 1, 2, 2, 1, 5),
        ("currency_breakdown", 2, 2, 2, 1, 5),
        ("daily_volume", 2, 2, 2, 1, 5),
        ("failure_rate_by_source", 2, 2, 2, 1, 5),
        ("top_counterparties", 2, 2, 2, 1, 5),
    ]

    run.run_stage("extract")
    assert list(run.finished()) == ["extract"]
    run.run()
    assert tuple(run.finished()) == STAGES
    assert tuples_of(read_summary(spark, destination.output_dir)) == summary
    assert read_dead_letters(spark, destination.dead_letters).count() == 1


def test_landing_folder_load_reports_results_per_file(spark, tmp_path, destination):
    base_csv = as_csv(
        [card_line(), card_line(txn_amount="0.25"), card_line(txn_status="?")],
        ["x", *sorted(CARDS.columns)],
    )
    contents = {
        "cards/good": base_csv + "too,short\n",
        "cards/marked é": "\N{ZERO WIDTH NO-BREAK SPACE}"
        + as_csv([card_line()], CARDS.columns),
        "cards/empty 100%": "",
        "cards/header_only": as_csv([], CARDS.columns),
        "cards/unclosed": as_csv([], CARDS.columns) + '"' + base_csv,
        "transfers/narrow": as_csv([transfer_line()] * 2, list(TRANSFERS.columns)[1:]),
        "wallets/unknown": base_csv,
    }
    for name, content in contents.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content.encode())

    counts = landed_files.load_landing_folder(spark, tmp_path / "in", destination)
    short_id = F.substring_index("file_id", "/", -1)
    assert tuples_of(counts.withColumn("file_id", short_id)) == [
        ("empty 100%", "cards", True, 0, 0, 0, 0.0),
        ("good", "cards", False, 4, 2, 2, 12.75),
        ("header_only", "cards", False, 0, 0, 0, 0.0),
        ("marked é", "cards", False, 1, 1, 0, 12.5),
        ("narrow", "transfers", True, 2, 0, 2, 0.0),
        ("unclosed", "cards", False, 1, 0, 1, 0.0),
        ("unknown", "wallets", True, 3, 0, 3, 0.0),
    ]
    quarantine = spark.read.parquet(destination.path("quarantine")).select(
        short_id, "missing_columns"
    )
    assert tuples_of(quarantine) == [
        ("empty 100%", list(CARDS.columns)),
        ("narrow", ["transfer_id"]),
        ("unknown", None),
    ]
    dead_letters = spark.read.json(destination.dead_letters).select(
        short_id, "record_no", "error_codes"
    )
    assert tuples_of(dead_letters) == [
        ("good", 3, "unmapped_status"),
        ("good", 4, "ragged_row"),
        ("unclosed", 1, "ragged_row"),
    ]
    assert read_event_table(spark, destination.table).count() == 3


def test_landed_sample_files_match_python_parsing_and_sql_validation(spark, tmp_path):
    feed_files = pq.read_table(f"{sample_data('sf0.1')}/feed_files.parquet").to_pylist()
    totals = {}
    for feed in FEEDS:
        lines = []
        for file in (
            file for file in feed_files if file["source_system"] == feed.source_system
        ):
            header, *records = [
                row
                for row in csv.reader(io.StringIO(file["content"], newline=""))
                if row
            ] or [[]]
            is_quarantined = not set(feed.columns) <= set(header)
            totals[file["file_id"]] = (feed.source_system, is_quarantined, len(records))
            well_formed = [
                cells
                for cells in records
                if len(cells) == len(header) and not is_quarantined
            ]
            lines += [
                dict(zip(header, cells), row_id=file["file_id"])
                for cells in well_formed
            ]
        add_rows(tmp_path, feed.table, lines)

    per_file_sql = f"SELECT row_id, count(*), sum(amount)::DOUBLE FROM ({statement('ingest/valid_lines')}) GROUP BY 1"
    valid_totals = {
        row[0]: row[1:] for row in tuples_of(run_sql(per_file_sql, str(tmp_path)))
    }
    expected = []
    for file_id, (source_system, is_quarantined, total) in totals.items():
        valid, amount = valid_totals.get(file_id, (0, 0.0))
        expected.append(
            (
                file_id,
                source_system,
                is_quarantined,
                total,
                valid,
                total - valid,
                amount,
            )
        )
    assert_same_rows(
        tuples_of(queries.load_landed_files(spark, sample_data("sf0.1"))), expected
    )


def test_merge_is_atomic_and_idempotent(spark, table, cards, destination, monkeypatch):
    history = [
        event(source_event_id=name, status="pending")
        for name in ("kept", "settled", "")
    ]
    lines = cards(
        card_line(txn_id="settled", landed_at=at(days=5)),
        card_line(txn_id="settled", txn_status="declined", landed_at=at(days=4)),
        card_line(txn_id="kept", txn_amount="-1"),
        card_line(txn_id="new"),
        card_line(txn_id=None),
    )
    payments = CurrentPayments(spark, destination)
    payments.start(table("payment_events", history))

    def read_state():
        return tuples_of(payments.read(), "source_event_id", "status", "action")

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "write_json", stop)
        payments.merge(lines)
    assert read_state() == [("kept", "pending", "kept"), ("settled", "pending", "kept")]
    payments.merge(lines)
    assert read_state() == [
        ("kept", "pending", "kept"),
        ("new", "completed", "inserted"),
        ("settled", "completed", "updated"),
    ]
    merged = payments.read().drop("action").toArrow()
    payments.merge(lines)
    assert_same_table(payments.read().drop("action"), merged)

    error_codes = tuples_of(
        read_dead_letters(spark, destination.dead_letters), "error_codes"
    )
    assert error_codes == [("missing:source_event_id",), ("negative_amount",)]
    assert spark.read.parquet(destination.path("unidentified_events")).count() == 1


def test_deliveries_are_loaded_exactly_once(
    spark, tmp_path, destination, monkeypatch, files_read
):
    def write_delivery(*lines):
        for feed in FEEDS:
            (tmp_path / f"{feed.table}.parquet").mkdir(exist_ok=True)
        add_rows(tmp_path, CARDS.table, list(lines))

    load_deliveries = partial(
        incremental.load_deliveries, spark, str(tmp_path), destination
    )
    write_delivery(
        card_line(landed_at=at()),
        card_line(landed_at=at(days=1)),
        card_line(landed_at=at(days=1), txn_amount=""),
    )
    write_delivery(card_line(landed_at=at(days=2)))
    assert load_deliveries(through=date(2025, 3, 1)) == [date(2025, 3, 1)]
    first_day_files = stored_files(destination.table)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Destination, "export", stop)
        load_deliveries()
    assert incremental.delivery_report(spark, destination).count() == 1

    assert load_deliveries(days_per_step=1) == [date(2025, 3, 2), date(2025, 3, 3)]
    files_read.clear()
    assert load_deliveries() == [] and not files_read
    write_delivery(card_line(landed_at=at(days=2, hours=23)))
    assert load_deliveries() == [date(2025, 3, 3)] and len(files_read) == 2
    assert first_day_files.items() <= stored_files(destination.table).items()
    assert tuples_of(incremental.delivery_report(spark, destination)) == [
        (date(2025, 3, 1), "cards", 1, 1, 0, 0, 12.5),
        (date(2025, 3, 2), "cards", 2, 1, 1, 1, 12.5),
        (date(2025, 3, 3), "cards", 2, 2, 0, 2, 25.0),
    ]


def test_partially_backfilled_delivery_is_not_duplicated(spark, tmp_path, destination):
    lines = [
        card_line(),
        card_line(landed_at=at(days=1)),
        card_line(landed_at=at(days=1), txn_timestamp="2025-03-02"),
    ]
    for feed in FEEDS:
        data_dir = add_rows(tmp_path, feed.table, lines if feed is CARDS else [])
    first_day = date(2025, 3, 1)
    incremental.load_deliveries(spark, data_dir, destination, through=first_day)
    repair.reload_days(
        feeds.read_feed_tables(spark, data_dir), destination, first_day, first_day
    )
    incremental.load_deliveries(spark, data_dir, destination)
    assert tuples_of(
        incremental.delivery_report(spark, destination), "total", "valid"
    ) == [(1, 1), (2, 2)]


def test_reload_overwrites_only_selected_date_partitions(spark, cards, destination):
    def make_line(day, txn_id):
        return card_line(txn_id=txn_id, txn_timestamp=f"2025-03-0{day}T23:59:59Z")

    load_feeds(
        cards(
            make_line(1, "before"),
            make_line(2, "withdrawn"),
            make_line(3, "old"),
            make_line(5, "after"),
        ),
        destination,
    )
    untouched_files = stored_files(f"{destination.table}/event_date=2025-03-01")
    for _ in range(2):
        lines = cards(
            make_line(1, "ignored"), make_line(3, "fresh"), make_line(4, "late")
        )
        repair.reload_days(lines, destination, date(2025, 3, 2), date(2025, 3, 4))
        stored = tuples_of(
            read_event_table(spark, destination.table), "source_event_id"
        )
        assert stored == [("after",), ("before",), ("fresh",), ("late",)]
    repair.reload_days(cards(), destination, date(2025, 3, 4), date(2025, 3, 9))
    assert tuples_of(read_event_table(spark, destination.table), "source_event_id") == [
        ("before",),
        ("fresh",),
    ]
    assert (
        untouched_files
        and untouched_files.items() <= stored_files(destination.table).items()
    )


def test_volume_summary_counts_each_load_once(spark, tmp_path, monkeypatch, files_read):
    def append_events(*events):
        return (
            add_rows(tmp_path, "payment_events", list(events))
            + "/payment_events.parquet"
        )

    def read_totals():
        return tuples_of(
            summary.read(),
            "payment_date",
            "txn_count",
            "total_amount",
            "last_loaded_at",
        )

    other_day_event = event(loaded_at=at(days=3), event_timestamp=at(days=2), amount=1)
    history_path = append_events(event(), event(loaded_at=at(days=2)), other_day_event)
    summary = VolumeSummary(spark, str(tmp_path / "summary"))
    summary.start(history_path, loaded_before=date(2025, 3, 3))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "write_json", stop)
        summary.refresh(history_path)
    assert summary.refresh(history_path) == 2
    files_read.clear()
    assert summary.refresh(history_path) == 0 and not files_read

    latest_load_time = at(days=3, hours=6)
    out_of_order = [event(loaded_at=at(days=2)), event(loaded_at=at(hours=1))]
    assert (
        summary.refresh(append_events(event(loaded_at=latest_load_time), *out_of_order))
        == 3
        and len(files_read) == 1
    )
    assert read_totals() == [
        (date(2025, 3, 1), 5, 50.0, latest_load_time),
        (date(2025, 3, 3), 1, 1.0, at(days=3)),
    ]

    rewritten_path = (
        add_rows(tmp_path / "rewritten", "payment_events", [event(amount=7)])
        + "/payment_events.parquet"
    )
    summary.refresh(rewritten_path)
    assert read_totals() == [(date(2025, 3, 1), 1, 7.0, at(days=1))]


def test_dead_letter_replay_is_idempotent(spark, tmp_path):
    destination = Destination.under(tmp_path / "out" / "replay")
    duplicate_fields = {
        "txn_id": "twin",
        "txn_status": " DECLINED\t",
        "txn_currency": "usd\r\n",
    }
    beyond_year_9999 = card_line(
        **duplicate_fields, txn_timestamp="9999-12-31T23:59:59-05:00"
    )
    lines = [
        card_line(**duplicate_fields),
        beyond_year_9999,
        card_line(**duplicate_fields),
    ]
    lines.append(card_line(txn_status="Approved", txn_amount="x"))
    lines.append(
        card_line(txn_status="PEND\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}NG")
    )
    for feed in FEEDS:
        add_rows(tmp_path, feed.table, lines if feed is CARDS else [])
    for _ in range(2):
        outcomes = queries.replay_dead_letters(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert [row[3:] for row in tuples_of(outcomes)] == [
            *[("", True, "failed", "USD")] * 3,
            ("unparseable:amount", False, None, None),
            ("unmapped_status", False, None, None),
        ]
        assert read_event_table(spark, destination.table).count() == 3
        assert read_dead_letters(spark, destination.path("unrecovered")).count() == 2


def test_reconcile_writes_feed_and_stored_values_for_mismatches(
    spark, table, cards, tmp_path
):
    history = table(
        "payment_events",
        [
            event(source_event_id="amended"),
            event(source_event_id="same", amount="12.5"),
        ],
    )
    repair.reconcile(
        history,
        cards(card_line(txn_id="amended"), card_line(txn_id="same")),
        str(tmp_path),
    )
    mismatches = spark.read.parquet(str(tmp_path / "outcome=money_differs"))
    assert mismatches.select(
        "source_event_id", "feed.amount", "stored.amount"
    ).collect() == [("amended", Decimal("12.5"), Decimal(10))]


def test_named_job_preserves_existing_load_in_shared_output_dir(
    spark, cards, destination
):
    load_feeds(cards(card_line()), destination)
    files_before = stored_files(destination.output_dir)
    queries.reload_event_days(spark, sample_data("sf0.001"), destination.output_dir)
    assert files_before.items() <= stored_files(destination.output_dir).items()
