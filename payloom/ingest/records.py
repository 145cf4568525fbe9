"""Validate and upgrade records submitted in the canonical layout under any contract version.

Amount, timestamp and metadata may be strings or already typed. A null value or a missing column is treated
as an absent field. Columns outside the event schema, such as ``record_id``, are passed through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from payloom.functions.amounts import parse_amount
from payloom.functions.json_text import json_object
from payloom.functions.text import deterministic_uuid, named
from payloom.functions.times import parse_iso_time
from payloom.ingest.contracts import (
    CONTRACTS,
    PARSED_FIELDS,
    error_codes,
    is_valid,
    get_contract_rules,
    raw_column_name,
)
from payloom.operators.projection import with_columns_evaluated_once
from payloom.schema import EVENT_V2, LATEST_VERSION, MONEY, TEXT
from payloom.sinks.exports import LOSSLESS_TIMESTAMP_OPTIONS


def parse(records: DataFrame) -> DataFrame:
    """Parse amount, timestamp and currency into canonical values, keeping the originals in ``raw_*`` columns."""
    missing_columns = {
        field.name: F.lit(None).cast("string")
        for field in EVENT_V2
        if field.name not in records.columns
    }
    records = records.withColumns(missing_columns).withColumnsRenamed(
        {name: raw_column_name(name) for name in PARSED_FIELDS}
    )
    types = {field.name: field.dataType for field in records.schema}
    amount = F.col("raw_amount")
    timestamp = F.col("raw_event_timestamp")
    metadata = F.col("raw_metadata")
    is_timestamp_type = types["raw_event_timestamp"] == TimestampType()
    parsed = with_columns_evaluated_once(
        records,
        amount=(
            amount
            if types["raw_amount"] == MONEY
            else parse_amount(amount.cast("string"))
        ),
        event_timestamp=(
            timestamp if is_timestamp_type else parse_iso_time(timestamp.cast("string"))
        ),
    )
    return parsed.withColumns(
        {
            "currency": F.upper("raw_currency"),
            "status": F.col("raw_status"),
            "raw_amount": amount.cast("string"),
            "raw_metadata": (
                metadata if types["raw_metadata"] == TEXT else F.to_json(metadata)
            ),
        }
    )


def validate(records: DataFrame, version: int = LATEST_VERSION) -> DataFrame:
    """Validate records against contract ``version``, regardless of the version they declare.

    Adds ``error_codes`` and ``valid``. An unregistered version raises ``UnknownContractError``.
    """
    codes = error_codes(get_contract_rules(version))
    return (
        parse(records).withColumn("error_codes", codes).withColumn("valid", is_valid())
    )


def upgrade(records: DataFrame) -> DataFrame:
    """Upgrade each record to the latest contract version and validate it against that version.

    A missing version defaults to 1. Migrating from version 1 clears the counterparty and metadata, which
    that version does not define. Version 2 includes every version 1 rule, so one validation pass covers
    both; it is also stricter, so a valid version 1 record can still be rejected. Any other version gets
    ``unknown_version`` as its only error code. A missing event id is derived from the entire raw record,
    and rejected records are preserved as JSON in ``record``.
    """
    parsed = parse(records)
    version = F.when(F.isnull("schema_version"), 1).otherwise(
        F.col("schema_version").try_cast("double")
    )
    is_known = version.isin(*CONTRACTS)
    is_latest = version == LATEST_VERSION
    rules = dict(get_contract_rules(LATEST_VERSION))
    rules["unparseable:metadata"] = is_latest & rules["unparseable:metadata"]
    validated = with_columns_evaluated_once(
        parsed,
        error_codes=F.when(is_known, error_codes(rules)).otherwise("unknown_version"),
    )

    raw_json = _serialize_raw_record(records)
    return validated.withColumns(
        {
            "event_id": F.coalesce("event_id", deterministic_uuid(raw_json)),
            "counterparty_id": F.when(is_latest, F.col("counterparty_id")),
            "counterparty_name": F.when(is_latest, F.col("counterparty_name")),
            "metadata": F.coalesce(
                F.when(is_latest, json_object(F.col("raw_metadata"))), F.create_map()
            ),
            "schema_version": F.when(is_known, LATEST_VERSION).otherwise(
                version.try_cast("int")
            ),
            "record": F.when(~is_valid(), raw_json),
        }
    )


def migrate(archive: DataFrame) -> DataFrame:
    """Migrate a version 1 archive to version 2 and validate its rows, regardless of the version they declare.

    Each row is validated against version 1 before migration and, if it passes, against version 2 afterwards.
    """
    raw_json = _serialize_raw_record(archive)
    validated_v1 = with_columns_evaluated_once(
        parse(archive), old_error_codes=error_codes(get_contract_rules(1))
    )
    migrated = validated_v1.withColumns(
        {
            "event_id": F.coalesce("event_id", deterministic_uuid(raw_json)),
            "counterparty_id": F.lit(None).cast(TEXT),
            "counterparty_name": F.lit(None).cast(TEXT),
            "raw_metadata": F.lit(None).cast(TEXT),
            "metadata": F.create_map().cast(EVENT_V2["metadata"].dataType),
            "schema_version": F.lit(2),
        }
    )
    codes = F.coalesce(
        F.nullif("old_error_codes", F.lit("")), error_codes(get_contract_rules(2))
    )
    validated = with_columns_evaluated_once(migrated, error_codes=codes).drop(
        "old_error_codes"
    )
    return validated.withColumn("record", F.when(~is_valid(), raw_json))


def _serialize_raw_record(records: DataFrame) -> Column:
    """Serialize the original input fields of a parsed row as JSON."""
    return F.to_json(
        F.struct(
            *(named(raw_column_name(name)).alias(name) for name in records.columns)
        ),
        LOSSLESS_TIMESTAMP_OPTIONS,
    )


def compare_versions(
    records: DataFrame, versions: Sequence[int] = tuple(CONTRACTS)
) -> DataFrame:
    """Count each producer's valid and invalid records under each of ``versions``, in one scan without migrating."""
    valid_counts = {
        version: F.count_if(error_codes(get_contract_rules(version)) == "")
        for version in versions
    }
    per_version = [
        F.struct(F.lit(version).alias("contract_version"), count.alias("valid"))
        for version, count in valid_counts.items()
    ]
    groups = parse(records).groupBy(
        _coalesce_to_absent("schema_version").alias("declared_version"),
        _coalesce_to_absent("source_system").alias("source_system"),
    )
    return (
        groups.agg(F.count("*").alias("total"), F.array(*per_version).alias("versions"))
        .select("*", F.inline("versions"))
        .withColumn("errors", F.col("total") - F.col("valid"))
        .select(
            "contract_version",
            "declared_version",
            "source_system",
            "total",
            "valid",
            "errors",
        )
    )


def _coalesce_to_absent(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("absent"))
