"""Test feed mapping, contract validation, record upgrades, and parsing of messages and landed files."""

import csv
import io
import json
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payloom.errors import UnknownContractError
from payloom.ingest import feeds, landed_files, messages, metadata, queries, records
from payloom.ingest.contracts import split_valid_rejected
from payloom.plans.queries import evolve_event_table
from payloom.quality import monitors
from payloom.schema import EVENT_V2, PAYMENT_FIELDS, metadata_columns
from payloom.sinks import exports
from payloom.sources.feeds import BILLS, CARDS, FEEDS, TRANSFERS
from payloom.sources.tables import read_history, read_table
from tests.support import (
    add_rows,
    assert_same_rows,
    assert_same_table,
    at,
    bill_line,
    card_line,
    event,
    record,
    rows_of,
    sample_data,
    transfer_line,
    tuples_of,
)

HALF_PAST_EIGHT = at(hours=8, minutes=30)


@pytest.mark.parametrize(
    ("feed", "line", "expected"),
    [
        (
            CARDS,
            card_line(txn_id="1"),
            (
                "cards",
                "1",
                "ann",
                None,
                "Corner Shop",
                Decimal("12.5"),
                "SAR",
                HALF_PAST_EIGHT,
            )
            + (
                "completed",
                "card_transaction",
                "debit",
                {"card_number": "0000XXXX0001", "mcc_code": "0780"},
            ),
        ),
        (
            TRANSFERS,
            transfer_line(transfer_id="2"),
            (
                "transfers",
                "2",
                "ann",
                "bo",
                None,
                Decimal(70),
                "USD",
                HALF_PAST_EIGHT + timedelta(milliseconds=250),
            )
            + ("completed", "transfer", "instant", {"reference_note": "lunch"}),
        ),
        (
            BILLS,
            bill_line(payment_id=None, user_id=" Ann ", biller_name=None),
            (
                "bill_payments",
                "",
                " Ann ",
                "W-1",
                "",
                Decimal("33.3"),
                "SAR",
                HALF_PAST_EIGHT,
            )
            + ("pending", "bill_payment", "water", {"account_number": "007"}),
        ),
    ],
)
def test_feed_line_maps_to_canonical_event(table, feed, line, expected):
    (actual,) = rows_of(
        metadata.unflatten(
            feeds.validate_lines(feeds.align_feed(table(feed.table, [line]), feed))
        )
    )
    assert (
        *(actual[name] for name in PAYMENT_FIELDS),
        dict(actual["metadata"]),
    ) == expected
    assert (actual["schema_version"], actual["error_codes"]) == (2, "")


def test_feed_validation_reports_all_error_codes_in_order(table):
    cases = [
        ({"txn_amount": "0", "txn_id": "", "customer_id": None}, ""),
        ({"txn_currency": "äöü"}, ""),
        ({"txn_currency": "ßa"}, ""),
        ({"txn_currency": "USD\n"}, "bad_currency"),
        ({"txn_currency": "US1"}, "bad_currency"),
        ({"txn_amount": None}, "unparseable:amount"),
        ({"txn_amount": "-0.00001"}, "amount_precision"),
        ({"txn_status": "Approved"}, "unmapped_status"),
        ({"txn_status": "completed"}, "unmapped_status"),
        (
            {
                "txn_amount": "-1",
                "txn_timestamp": "2025",
                "txn_status": None,
                "txn_currency": None,
            },
            "unparseable:event_timestamp,unmapped_status,negative_amount,bad_currency",
        ),
    ]
    validated = feeds.validate_lines(
        feeds.align_feed(
            table("card_feed", [card_line(**overrides) for overrides, _ in cases]),
            CARDS,
        )
    )
    assert [codes for _, codes in tuples_of(validated, "row_id", "error_codes")] == [
        codes for _, codes in cases
    ]
    assert {code for _, codes in cases for code in codes.split(",") if code} == set(
        feeds.FEED_ERROR_CODES
    )
    valid, rejected = split_valid_rejected(validated)
    assert (valid.count(), rejected.count()) == (3, 7)


def test_v2_contract_extends_v1_rules(table):
    cases = [
        ({}, "", ""),
        (
            {
                "event_id": None,
                "customer_id": "",
                "payment_type": "transfer",
                "schema_version": 9,
            },
            "",
            "",
        ),
        ({"currency": "ßab"}, "", ""),
        ({"currency": "DOLLARS"}, "", "bad_currency"),
        ({"amount": "-7"}, "", "negative_amount"),
        ({"amount": "1e30"}, "", "amount_precision"),
        ({"metadata": "[]"}, "", "unparseable:metadata"),
        ({"metadata": ""}, "", "unparseable:metadata"),
        ({"status": "lost"}, "bad_enum:status", "bad_enum:status"),
        (
            {"amount": None, "currency": None},
            "missing:amount,missing:currency",
            "missing:amount,missing:currency",
        ),
        (
            {
                "payment_type": None,
                "amount": "",
                "metadata": "7",
                "source_system": "Cards",
                "currency": "",
            },
            "missing:payment_type,unparseable:amount,bad_enum:source_system",
            "missing:payment_type,unparseable:amount,unparseable:metadata,bad_enum:source_system,bad_currency",
        ),
    ]
    input_df = table("event_records", [record(**case[0]) for case in cases])
    for version in (1, 2):
        results = tuples_of(
            records.validate(input_df, version), "record_id", "error_codes", "valid"
        )
        assert [result[1:] for result in results] == [
            (case[version], not case[version]) for case in cases
        ]


def test_unknown_contract_version_raises(table):
    input_df = table("event_records", [record()])
    with pytest.raises(UnknownContractError):
        records.validate(input_df, 3)
    with pytest.raises(UnknownContractError):
        records.compare_versions(input_df, [2, 0])


def test_upgrade_uses_per_record_schema_version(table):
    input_rows = [
        record(currency="usd"),
        record(schema_version=1, counterparty_id="x"),
        record(schema_version=None, metadata="not json"),
        record(schema_version=1, amount="-1"),
        record(schema_version=3, amount=None),
    ]
    upgraded = sorted(
        rows_of(records.upgrade(table("event_records", input_rows))),
        key=lambda row: row["record_id"],
    )
    assert [row["error_codes"] for row in upgraded] == [
        "",
        "",
        "",
        "negative_amount",
        "unknown_version",
    ]
    fields = (
        "currency",
        "counterparty_id",
        "counterparty_name",
        "metadata",
        "schema_version",
    )
    assert [tuple(row[name] for name in fields) for row in upgraded[:3]] == [
        ("USD", None, "Corner Shop", [("till", "4")], 2),
        ("SAR", None, None, [], 2),
        ("SAR", None, None, [], 2),
    ]
    original = json.loads(upgraded[3]["record"])
    assert (
        original["amount"],
        original["counterparty_name"],
        original["schema_version"],
    ) == ("-1", "Corner Shop", 1)


def test_upgrade_preserves_event_ids_and_generates_missing_ids_deterministically(table):
    input_rows = [
        record(event_id=input_id, source_event_id="same")
        for input_id in ("mine", "", None, None)
    ]
    upgraded = records.upgrade(table("event_records", input_rows))
    ids = [event_id for _, event_id in tuples_of(upgraded, "record_id", "event_id")]
    assert ids[:2] == ["mine", ""] and len(ids[2]) == 36 and ids[2] != ids[3]
    assert ids == [
        event_id
        for _, event_id in tuples_of(upgraded.repartition(3), "record_id", "event_id")
    ]


def test_missing_schema_version_column_defaults_to_v1(table):
    (upgraded,) = rows_of(
        records.upgrade(
            table("event_records", [record()]).drop("schema_version", "event_id")
        )
    )
    assert (
        upgraded["error_codes"],
        upgraded["counterparty_name"],
        upgraded["schema_version"],
    ) == ("", None, 2)


def test_upgrade_is_idempotent(spark):
    def upgrade(df):
        return split_valid_rejected(records.upgrade(df))[0].select(*EVENT_V2.names)

    upgraded = upgrade(read_table(spark, sample_data("sf0.01"), "event_records"))
    json_col = F.to_json("metadata")
    assert_same_table(
        upgrade(upgraded).withColumn("metadata", json_col),
        upgraded.withColumn("metadata", json_col),
    )


def test_event_serialization_round_trip(spark, tmp_path):
    events = metadata.unflatten(read_history(spark, sample_data("sf0.01"))).select(
        *EVENT_V2.names
    )
    exports.write_records(events, str(tmp_path))
    assert_same_table(
        records.upgrade(exports.read_records(spark, str(tmp_path))).select(
            *EVENT_V2.names
        ),
        events,
    )


def test_message_outcomes(table):
    # Each synthetic payload appends members to a valid record; duplicate keys resolve to the last value.
    valid_prefix = json.dumps(
        {name: record()[name] for name in PAYMENT_FIELDS if name in record()}
    )[:-1]
    cases = {
        "}": ("loaded", Decimal("12.5"), None),
        ',"schema_version":2,"extra":[1],"metadata":null}': (
            "loaded",
            Decimal("12.5"),
            "Corner Shop",
        ),
        ',"schema_version":2.0,"counterparty_name":7.10}': (
            "loaded",
            Decimal("12.5"),
            "7.10",
        ),
        ',"amount":12345678901234.5678}': (
            "loaded",
            Decimal("12345678901234.5678"),
            None,
        ),
        ',"schema_version":1,"metadata":7}': ("loaded", Decimal("12.5"), None),
        ',"schema_version":2,"metadata":"{}"}': ("invalid",),
        ',"amount":0.10000000000000000001}': ("invalid",),
        ',"customer_id":null}': ("invalid",),
        ',"schema_version":"2"}': ("unknown_version",),
        ',"schema_version":null}': ("unknown_version",),
        ',"schema_version":true,"amount":null}': ("unknown_version",),
        "": ("malformed",),
        "} trailing": ("malformed",),
    }
    payloads = [valid_prefix + suffix for suffix in cases] + [None, "", "[]"]
    messages_df = table(
        "event_messages",
        [{"message_id": i, "payload": text} for i, text in enumerate(payloads)],
    )
    validated = messages.validate_messages(messages_df).select(
        "message_id", messages.outcome(), "amount", "counterparty_name"
    )
    actual = [
        row[1:] if row[1] == "loaded" else row[1:2] for row in tuples_of(validated)
    ]
    assert actual == [*cases.values(), *[("malformed",)] * 3]


def test_sample_message_validation_matches_python_decoded_records(spark, table):
    messages_df = read_table(spark, sample_data("sf0.01"), "event_messages").distinct()
    decoded, malformed = [], []
    for message in rows_of(messages_df):
        try:
            members = dict(json.loads(message["payload"], parse_float=str).items())
        except (ValueError, TypeError, AttributeError):
            malformed.append((message["message_id"],))
            continue
        version = members.get("schema_version", 1)
        members["schema_version"] = version if version in (1, 2) else 0
        members["metadata"] = (
            None if members.get("metadata") is None else json.dumps(members["metadata"])
        )
        decoded.append(
            {name: members.get(name) for name in EVENT_V2.names}
            | {"record_id": message["message_id"]}
        )

    validated = messages.validate_messages(messages_df)
    columns = ["error_codes", *PAYMENT_FIELDS, "metadata"]
    assert tuples_of(
        validated.filter("error_codes = 'malformed'").select("message_id")
    ) == sorted(malformed)
    assert_same_table(
        validated.filter("error_codes <> 'malformed'").select(
            F.col("message_id").alias("record_id"), *columns
        ),
        records.upgrade(table("event_records", decoded)).select("record_id", *columns),
    )


def test_flatten_metadata_preserves_values_for_edge_case_keys(
    spark, configure, tmp_path
):
    configure({"spark.sql.caseSensitive": "false"})
    json_docs = [
        '{"a.b": 1, "back`tick": "", "Way": "up", "gone": null}',
        '{"way": "down", "": {}}',
        '{"way": "on"}',
        "7",
    ]
    add_rows(
        tmp_path,
        "event_records",
        [record(record_id=i, metadata=text) for i, text in enumerate(json_docs)],
    )
    assert tuples_of(
        queries.flatten_metadata(spark, str(tmp_path), str(tmp_path / "out"))
    ) == [
        (0, "metadata__Way", "up"),
        (0, "metadata__a.b", "1"),
        (0, "metadata__back`tick", ""),
        (1, "metadata__", "{}"),
        (1, "metadata__way", "down"),
        (2, "metadata__way", "on"),
    ]
    output_df = spark.read.parquet(str(tmp_path / "out" / "flat_records"))
    assert output_df.count() == 4
    keys = ["", "Way", "a.b", "back`tick", "gone", "way"]
    assert metadata_columns(output_df.columns) == [f"metadata__{key}" for key in keys]


def test_schema_evolution_adds_separate_columns_for_keys_differing_in_case(
    spark, configure, tmp_path
):
    configure({"spark.sql.caseSensitive": "false"})
    json_docs = [
        '{"till": "1", "none": null}',
        '{"Till": "2", "MCC_code": "3", "till": "1"}',
    ]
    daily_records = [
        record(metadata=text, received_at=at(days=day))
        for day, text in enumerate(json_docs)
    ]
    add_rows(tmp_path, "event_records", daily_records)
    column_stats = evolve_event_table(
        spark, add_rows(tmp_path, "payment_events", [event()])
    )
    assert [row for row in tuples_of(column_stats) if row[1]] == [
        ("metadata__MCC_code", date(2025, 3, 2), 1, 1, 3),
        ("metadata__Till", date(2025, 3, 2), 1, 1, 3),
        ("metadata__none", date(2025, 3, 1), 0, 0, 3),
        ("metadata__till", date(2025, 3, 1), 2, 1, 3),
    ]


def test_flatten_metadata_creates_column_per_key_at_high_cardinality(spark, tmp_path):
    rows = [
        record(record_id=i, metadata=json.dumps({f"key{i}": "x"})) for i in range(1005)
    ]
    cells = queries.flatten_metadata(
        spark, add_rows(tmp_path, "event_records", rows), str(tmp_path / "out")
    )
    assert tuples_of(cells) == [(i, f"metadata__key{i}", "x") for i in range(1005)]
    assert (
        len(
            metadata_columns(
                spark.read.parquet(str(tmp_path / "out" / "flat_records")).columns
            )
        )
        == 1005
    )


def test_scan_cells_maps_values_by_header_name(table):
    contents = [
        '\r\na,b,a\r\n1," x,""y""\n",3\n\n4\n5,,7,8',
        "only,a,header\n",
        "",
        'a\n"never closed\n,x',
    ]
    files = table(
        "feed_files",
        [{"file_id": i, "content": content} for i, content in enumerate(contents)],
    )
    assert tuples_of(landed_files.scan_cells(files)) == [
        (0, 1, "a", "3", False),
        (0, 1, "b", ' x,"y"\n', False),
        (0, 2, "a", None, True),
        (0, 2, "b", None, True),
        (0, 3, "a", "7", True),
        (0, 3, "b", "", True),
        (3, 1, "a", "never closed\n,x", False),
    ]


def test_sample_file_cells_and_schema_drift_match_python_reference(spark):
    files = read_table(spark, sample_data("sf0.1"), "feed_files")
    expected_columns = {feed.source_system: set(feed.columns) for feed in FEEDS}
    cells, drift = [], {}
    for file in rows_of(files):
        header, *lines = [
            row for row in csv.reader(io.StringIO(file["content"], newline="")) if row
        ] or [[]]
        for line_number, line in enumerate(lines, 1):
            column_values = dict(zip(header, line + [None] * len(header)))
            cells += [
                (file["file_id"], line_number, *cell, len(line) != len(header))
                for cell in column_values.items()
            ]
        for name in set(header) ^ expected_columns[file["source_system"]]:
            change = "added" if name in header else "missing"
            drift.setdefault((file["source_system"], name, change), []).append(
                file["landed_at"]
            )

    assert Counter(
        tuple(row.values()) for row in rows_of(landed_files.scan_cells(files))
    ) == Counter(cells)
    expected_drift = [
        (*key, len(timestamps), min(timestamps), max(timestamps))
        for key, timestamps in drift.items()
    ]
    assert_same_rows(tuples_of(monitors.schema_drift(files)), expected_drift)


def test_schema_drift_skips_unknown_sources_and_reports_all_columns_missing_for_empty_file(
    table,
):
    files = [
        {"file_id": 1, "source_system": "wallets", "content": "a,b", "landed_at": at()},
        {
            "file_id": 2,
            "source_system": "transfers",
            "content": "\n\n",
            "landed_at": at(),
        },
        {
            "file_id": 3,
            "source_system": "cards",
            "content": ",".join(["x", *CARDS.columns, '"x"']),
            "landed_at": at(),
        },
    ]
    drift = monitors.schema_drift(table("feed_files", files))
    assert tuples_of(drift, "source_system", "column_name", "change", "file_count") == [
        ("cards", "x", "added", 1),
        *(("transfers", name, "missing", 1) for name in sorted(TRANSFERS.columns)),
    ]
