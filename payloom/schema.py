"""Schemas and allowed values for the canonical payment event."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Allowed values for the event's three enum fields.
SOURCE_SYSTEMS = ("cards", "transfers", "bill_payments")
STATUSES = ("completed", "failed", "pending")
PAYMENT_TYPES = ("card_transaction", "transfer", "bill_payment")

HOME_CURRENCY = "SAR"
LATEST_VERSION = 2
METADATA_PREFIX = "metadata__"

# The business key of a payment. One payment may have several events: resends, reloads, status updates.
PAYMENT_KEY = ("source_system", "source_event_id")

MONEY = DecimalType(18, 4)
TEXT = StringType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


def add_event_date_field(schema: StructType) -> StructType:
    """Return ``schema`` with the ``event_date`` partition column last, as in a partitioned table."""
    return StructType(
        [*drop_fields(schema, "event_date"), StructField("event_date", DateType())]
    )


# Version 2 of the event, as submitted by producers and exported to downstream systems.
EVENT_V2 = make_schema(
    event_id=TEXT,
    source_system=TEXT,
    source_event_id=TEXT,
    customer_id=TEXT,
    counterparty_id=TEXT,
    counterparty_name=TEXT,
    amount=MONEY,
    currency=TEXT,
    event_timestamp=TimestampType(),
    status=TEXT,
    payment_type=TEXT,
    payment_method=TEXT,
    metadata=MapType(TEXT, TEXT),
    schema_version=IntegerType(),
)

# Version 1 is flat, with no counterparty or metadata fields.
EVENT_V1 = drop_fields(EVENT_V2, "counterparty_id", "counterparty_name", "metadata")

# The business fields of a payment, excluding the event ID, metadata and schema version.
PAYMENT_FIELDS = tuple(
    drop_fields(EVENT_V2, "event_id", "metadata", "schema_version").names
)

# The event table flattens metadata into one column per key to allow column pruning.
STORED_EVENT = StructType(
    drop_fields(EVENT_V2, "metadata", "schema_version").fields
    + make_schema(
        metadata__card_number=TEXT,
        metadata__mcc_code=TEXT,
        metadata__reference_note=TEXT,
        metadata__account_number=TEXT,
        schema_version=IntegerType(),
        loaded_at=TimestampType(),
    ).fields
)


def metadata_columns(columns: list[str]) -> list[str]:
    """Return the flattened metadata columns in ``columns``."""
    return [name for name in columns if name.startswith(METADATA_PREFIX)]
