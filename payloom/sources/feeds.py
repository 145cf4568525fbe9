"""Declarative payment feed definitions: column mappings, status mappings and timestamp formats."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column

from payloom.functions.times import (
    parse_day_first_time,
    parse_epoch_millis,
    parse_iso_time,
)


@dataclass(frozen=True, eq=False)
class Feed:
    """Mapping from one producer's records to the canonical event schema.

    ``columns`` maps each CSV header to its event column, and ``statuses`` maps the producer's
    status values to the canonical ones. ``file_name`` is the feed's CSV file, or directory of CSV
    files, in a delivery directory. ``table`` is the Parquet table that the same records land in.
    """

    source_system: str
    payment_type: str
    file_name: str
    table: str
    columns: Mapping[str, str]
    statuses: Mapping[str, str]
    parse_time: Callable[[Column], Column]


CARDS = Feed(
    source_system="cards",
    payment_type="card_transaction",
    file_name="cards_events.csv",
    table="card_feed",
    columns={
        "txn_id": "source_event_id",
        "card_number": "metadata__card_number",
        "customer_id": "customer_id",
        "merchant_name": "counterparty_name",
        "txn_amount": "amount",
        "txn_currency": "currency",
        "txn_timestamp": "event_timestamp",
        "txn_status": "status",
        "card_type": "payment_method",
        "mcc_code": "metadata__mcc_code",
    },
    statuses={"approved": "completed", "declined": "failed", "pending": "pending"},
    parse_time=parse_iso_time,
)

TRANSFERS = Feed(
    source_system="transfers",
    payment_type="transfer",
    file_name="transfers_events.csv",
    table="transfer_feed",
    columns={
        "transfer_id": "source_event_id",
        "sender_id": "customer_id",
        "receiver_id": "counterparty_id",
        "amount": "amount",
        "ccy": "currency",
        "created_at": "event_timestamp",
        "state": "status",
        "transfer_type": "payment_method",
        "reference_note": "metadata__reference_note",
    },
    statuses={"COMPLETED": "completed", "FAILED": "failed", "PROCESSING": "pending"},
    parse_time=parse_epoch_millis,
)

BILLS = Feed(
    source_system="bill_payments",
    payment_type="bill_payment",
    file_name="bill_payments_events.csv",
    table="bill_feed",
    columns={
        "payment_id": "source_event_id",
        "user_id": "customer_id",
        "biller_code": "counterparty_id",
        "biller_name": "counterparty_name",
        "pay_amount": "amount",
        "currency_code": "currency",
        "payment_date": "event_timestamp",
        "payment_status": "status",
        "bill_category": "payment_method",
        "account_number": "metadata__account_number",
    },
    statuses={"success": "completed", "failed": "failed", "in_progress": "pending"},
    parse_time=parse_day_first_time,
)

FEEDS = (CARDS, TRANSFERS, BILLS)
