"""End-to-end CLI tests, from CSV ingestion to reports and exports."""

import json

import pytest

from payloom.cli import main
from payloom.sources.feeds import CARDS, FEEDS
from payloom.sources.tables import read_events
from tests.support import (
    add_rows,
    as_csv,
    assert_same_table,
    card_line,
    write_feed_files,
    event,
    record,
    sample_data,
    transfer,
    transfer_line,
    tuples_of,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


def test_load_replay_and_analyze(spark, run, tmp_path):
    cards = [card_line(txn_id="resent")] * 2 + [card_line(txn_status="APPROVED")]
    delivery_dir = write_feed_files(tmp_path / "in", cards, [transfer_line()])
    out = tmp_path / "out"
    assert "break the contract" in run("load", delivery_dir, out, "--strict", status=1)
    assert json.loads(run("load", delivery_dir, out))["valid"] == 3
    assert "true" in run("replay", out / "dead_letters", out)
    assert run(
        "sql", out / "events", "SELECT count(*) AS n FROM events", "--view", "events"
    ).split() == ["n", "4"]
    assert "UNRESOLVED_COLUMN" in run(
        "sql", out / "events", "SELECT nothing FROM payments", status=1
    )

    run("dedupe", out / "events", tmp_path / "repaired")
    filter_args = [
        "--currencies",
        "SAR",
        "--date-from",
        "2025-03-01",
        "--amount-max",
        "12.5",
    ]
    assert json.loads(run("dashboard", tmp_path / "repaired", *filter_args))[
        "volume_by_type"
    ] == {"card_transaction": 25}
    run("export-csv", tmp_path / "repaired", tmp_path / "export", *filter_args)
    assert spark.read.csv(str(tmp_path / "export"), header=True).count() == 2
    assert "cross_product_customers" in run("report", out / "events", out)
    assert "USD" in run("run", "currency_breakdown", out)

    run("train-failure-model", out / "events", tmp_path / "model")
    run("score-failures", tmp_path / "model", out / "events", tmp_path / "scores")
    assert (
        spark.read.parquet(str(tmp_path / "scores"))
        .filter("failure_probability < 0.5")
        .count()
        == 4
    )


def test_all_loaders_write_to_same_table_and_refresh_snapshot(spark, run, tmp_path):
    data_dir = tmp_path / "data"
    out = tmp_path / "out"
    card_rows = [
        card_line(),
        card_line(txn_timestamp="2025-03-02"),
        card_line(txn_status="APPROVED"),
    ]
    for feed in FEEDS:
        add_rows(data_dir, feed.table, card_rows if feed is CARDS else [])
    add_rows(data_dir, "event_records", [record(record_id=7), record(amount="?")])
    add_rows(data_dir, "legacy_events", [event()])
    payload = json.dumps(record(metadata={"gate": "b"}), default=str)
    add_rows(data_dir, "event_messages", [{"message_id": 1, "payload": payload}] * 2)
    steps = [
        (2, "load-deliveries", data_dir, out),
        (
            3,
            "load-records",
            data_dir / "event_records.parquet",
            out,
            "--mode",
            "append",
        ),
        (4, "replay", out / "dead_letters", out),
        (
            5,
            "load",
            write_feed_files(tmp_path / "in", [card_line()]),
            out,
            "--mode",
            "append",
        ),
        (
            6,
            "load-archive",
            data_dir / "legacy_events.parquet",
            out,
            "--mode",
            "append",
        ),
        (7, "load-messages", data_dir, out),
        (7, "reload-days", data_dir, out / "events", "2025-03-02", "2025-03-02"),
    ]
    for expected_count, *command in steps:
        run(*command)
        snapshot = spark.read.parquet(str(out / "payment_events.parquet"))
        assert_same_table(
            read_events(spark, str(out / "events")).drop("event_date"), snapshot
        )
        assert (
            snapshot.dropna(subset=["event_id", "loaded_at"]).count() == expected_count
        )
    added_column_values = set(
        tuples_of(snapshot, "record_id", "metadata__till", "metadata__gate")
    )
    assert added_column_values == {
        (None, None, None),
        (7, "4", None),
        (None, None, "b"),
    }
    assert spark.read.json(str(out / "dead_letters")).count() == 2


def test_dashboard_queries_default_to_all_data_and_accept_filters(run, tmp_path):
    add_rows(
        tmp_path,
        "payment_events",
        [event(event_id="card"), transfer("ann", "bo", event_id="sent", amount=3)],
    )
    page = json.loads(
        run(
            "dashboard",
            tmp_path / "payment_events.parquet",
            "--columns",
            "event_id",
            "amt",
        )
    )
    assert page["top_customers"] == [
        {"customer_id": "ann", "products": 2, "txns": 2, "total_spend": 13}
    ]
    assert page["preview"] == [
        {"event_id": "card", "amt": 10},
        {"event_id": "sent", "amt": 3},
    ]

    assert "ann" in run("run", "top_cross_product_customers", tmp_path)
    assert "ann" not in run(
        "run", "top_cross_product_customers", tmp_path, "--amount-min", "5"
    )
    preview = run(
        "run",
        "explore_events",
        tmp_path,
        "--source-systems",
        "transfers",
        "--columns",
        "counterparty_id",
    )
    assert [
        line.strip("| ") for line in preview.splitlines() if line.startswith("|")
    ] == ["counterparty_id", "bo"]
    assert "takes no selection" in run(
        "run", "daily_volume", tmp_path, "--currencies", "SAR", status=1
    )


def test_daily_run_by_stage(run, tmp_path):
    command = [
        "daily-run",
        write_feed_files(tmp_path / "in", [card_line()]),
        tmp_path / "out",
        "--run-id",
        "monday",
    ]
    assert "has to finish" in run(*command, "--stage", "load", status=1)
    assert list(json.loads(run(*command, "--stage", "extract"))) == ["extract"]
    assert json.loads(run(*command))["load"]["valid"] == 1


def test_file_record_and_delivery_load_commands(run, tmp_path):
    data_dir = sample_data("sf0.001")
    (tmp_path / "landing" / "cards").mkdir(parents=True)
    (tmp_path / "landing" / "cards" / "1.csv").write_text(
        as_csv([card_line()], CARDS.columns)
    )
    assert "12.5" in run("load-files", tmp_path / "landing", tmp_path / "files")
    run(
        "reload-days",
        data_dir,
        tmp_path / "files" / "events",
        "2025-07-01",
        "2025-07-01",
    )
    assert len(list((tmp_path / "files" / "events").glob("event_date=*"))) == 2
    assert (
        json.loads(
            run(
                "load-records",
                f"{data_dir}/event_records.parquet",
                tmp_path / "records",
            )
        )["valid"]
        > 0
    )
    run("export-csv", tmp_path / "records" / "events", tmp_path / "export")
    stdout = run(
        "load-deliveries", data_dir, tmp_path / "deliveries", "--through", "2025-07-01"
    )
    assert json.loads(stdout) == {"loaded": ["2025-07-01"]}


def test_named_queries(spark, run, tmp_path):
    assert "customer_360" in run("list")
    assert "no query named" in run("run", "nothing", tmp_path, status=1)
    assert "Run a load first" in run("run", "daily_volume", tmp_path, status=1)
    run("run", "feed_dead_letters", sample_data("sf0.001"), "--output-dir", tmp_path)
    dead_letter_dir = tmp_path / "dead_letters"
    result_dir = tmp_path / "results" / "feed_dead_letters"
    assert (
        spark.read.json(str(dead_letter_dir)).count()
        == spark.read.parquet(str(result_dir)).count()
        > 0
    )


def test_command_refuses_to_overwrite_input(run, tmp_path):
    assert "must not lie within" in run("dedupe", tmp_path, tmp_path, status=1)
