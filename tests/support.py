"""Shared test helpers for comparing tables, running SQL and building small synthetic inputs."""

import csv
import io
import math
import os
from collections.abc import Collection, Iterable
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from payloom.sources.feeds import FEEDS
from payloom.sources.tables import SCHEMAS

START = datetime(2025, 3, 1, tzinfo=timezone.utc)

_serial = count(1)


def sample_data(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``, treating missing tables as empty."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name, schema in SCHEMAS.items():
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
            else:
                conn.register(name, to_arrow_schema(schema).empty_table())
        return pa.table(conn.sql(sql))


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain(mode)`` as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def rows_of(result: DataFrame | pa.Table) -> list[dict]:
    """Collect ``result`` as a list of dicts, with timestamps in UTC."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def tuples_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) of ``result`` as a sorted list of tuples."""
    return _sorted(
        [tuple(row[name] for name in columns or row) for row in rows_of(result)]
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that columns and rows match, comparing doubles with a relative tolerance and other values exactly."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    got, wanted = (
        [tuple(row.values()) for row in table.to_pylist()]
        for table in (actual, expected)
    )
    assert_same_rows(got, wanted, ordered)


def assert_same_rows(
    got: list[tuple], wanted: list[tuple], ordered: bool = False
) -> None:
    """Assert that two lists of tuples match, comparing values as in :func:`assert_same_table`."""
    if not ordered:
        got, wanted = _sorted(got), _sorted(wanted)
    for got_row, wanted_row in zip(got, wanted):
        assert len(got_row) == len(wanted_row) and all(
            map(_values_match, got_row, wanted_row)
        ), (got_row, wanted_row)
    assert len(got) == len(wanted), (len(got), len(wanted))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11)
    return got == wanted


def _sorted(rows: list[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return (
            value is None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def at(**offset: float) -> datetime:
    """Return a timestamp offset from midnight UTC on 2025-03-01, e.g. ``at(days=2, hours=3)``."""
    return START + timedelta(**offset)


def add_rows(data_dir: Path | str, table_name: str, rows: list[dict] | pa.Table) -> str:
    """Append ``rows`` to a table in ``data_dir`` as a new Parquet file, and return ``data_dir``."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))
        if isinstance(rows, list)
        else rows
    )
    pq.write_table(table, table_dir / f"part-{next(_serial):06d}.parquet")
    return str(data_dir)


def as_csv(rows: Iterable[dict], header: Collection[str]) -> str:
    """Serialize ``rows`` to CSV with the given ``header`` and CRLF line endings."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def write_feed_files(
    delivery_dir: Path,
    cards: Iterable = (),
    transfers: Iterable = (),
    bills: Iterable = (),
) -> str:
    """Write the three feed CSVs to ``delivery_dir``, with columns in alphabetical rather than schema order."""
    delivery_dir.mkdir(exist_ok=True)
    for feed, rows in zip(FEEDS, (cards, transfers, bills)):
        (delivery_dir / feed.file_name).write_bytes(
            as_csv(rows, sorted(feed.columns)).encode()
        )
    return str(delivery_dir)


# All rows below, including card and account numbers, are synthetic test data.


def event(**overrides: object) -> dict:
    """Build a stored card payment event with unique IDs. ``amount`` may be an integer or a string."""
    sequence_id = next(_serial)
    row = {
        "event_id": f"event-{sequence_id:06d}",
        "source_system": "cards",
        "source_event_id": f"P-{sequence_id:06d}",
        "customer_id": "ann",
        "counterparty_name": "Corner Shop",
        "amount": 10,
        "currency": "SAR",
        "event_timestamp": START,
        "status": "completed",
        "payment_type": "card_transaction",
        "schema_version": 2,
        "loaded_at": at(days=1),
    } | overrides
    return row | {"amount": Decimal(row["amount"])}


def transfer(sender: str, receiver: str | None, **overrides: object) -> dict:
    """Build a stored transfer event."""
    defaults = {
        "source_system": "transfers",
        "payment_type": "transfer",
        "counterparty_name": None,
    }
    return event(
        **defaults | {"customer_id": sender, "counterparty_id": receiver} | overrides
    )


def card_line(**overrides: object) -> dict:
    """Build a valid card feed row."""
    row_id = next(_serial)
    return {
        "row_id": row_id,
        "txn_id": f"C-{row_id}",
        "card_number": "0000XXXX0001",
        "customer_id": "ann",
        "merchant_name": "Corner Shop",
        "txn_amount": "12.50",
        "txn_currency": "SAR",
        "txn_timestamp": "2025-03-01T08:30:00Z",
        "txn_status": "approved",
        "card_type": "debit",
        "mcc_code": "0780",
        "landed_at": at(hours=9),
    } | overrides


def transfer_line(**overrides: object) -> dict:
    """Build a valid transfer feed row."""
    row_id = next(_serial)
    return {
        "row_id": row_id,
        "transfer_id": f"T-{row_id}",
        "sender_id": "ann",
        "receiver_id": "bo",
        "amount": "70",
        "ccy": "usd",
        "created_at": "1740817800250",
        "state": "COMPLETED",
        "transfer_type": "instant",
        "reference_note": "lunch",
        "landed_at": at(hours=9),
    } | overrides


def bill_line(**overrides: object) -> dict:
    """Build a valid bill feed row."""
    row_id = next(_serial)
    return {
        "row_id": row_id,
        "payment_id": f"B-{row_id}",
        "user_id": "ann",
        "biller_code": "W-1",
        "biller_name": "Town Water",
        "pay_amount": "33.3",
        "currency_code": "SAR",
        "payment_date": "01/03/2025 08:30",
        "payment_status": "in_progress",
        "bill_category": "water",
        "account_number": "007",
        "landed_at": at(hours=9),
    } | overrides


def record(**overrides: object) -> dict:
    """Build a valid submitted record with schema version 2."""
    record_id = next(_serial)
    return {
        "record_id": record_id,
        "event_id": f"event-{record_id}",
        "source_system": "cards",
        "source_event_id": f"R-{record_id}",
        "customer_id": "ann",
        "counterparty_name": "Corner Shop",
        "amount": "12.50",
        "currency": "SAR",
        "event_timestamp": "2025-03-01T08:30:00Z",
        "status": "completed",
        "payment_type": "card_transaction",
        "metadata": '{"till": "4"}',
        "schema_version": 2,
        "received_at": at(hours=9),
    } | overrides
