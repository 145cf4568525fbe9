"""Validate messages whose payload is a single record encoded as a JSON object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.amounts import parse_amount
from payloom.functions.json_text import json_object
from payloom.ingest import records
from payloom.ingest.contracts import CONTRACTS, is_valid
from payloom.operators.projection import with_columns_evaluated_once
from payloom.schema import EVENT_V2, drop_fields

_UNKNOWN_VERSION = -1


def validate_messages(messages_df: DataFrame) -> DataFrame:
    """Parse, upgrade and validate messages, returning validated rows with their ``message_id``.

    The error code is ``malformed`` unless the payload is one complete JSON object, and
    ``unknown_version`` if the declared version is not a JSON number matching a registered version. In other
    fields, JSON null is treated as missing. A rejected message's ``record`` is its original payload.
    """
    members_expr = json_object(
        F.col("payload"), verbatim=("metadata", "schema_version")
    )
    parsed_df = with_columns_evaluated_once(messages_df, members=members_expr)
    members = F.col("members")
    raw_version = members["schema_version"]
    parsed_version = parse_amount(raw_version)
    version = F.when(parsed_version.isin(*CONTRACTS), parsed_version.cast("int")).when(
        raw_version.isNotNull(), _UNKNOWN_VERSION
    )
    records_df = parsed_df.select(
        "message_id",
        "payload",
        members.isNull().alias("malformed"),
        *(
            members[name].alias(name)
            for name in drop_fields(EVENT_V2, "metadata", "schema_version").names
        ),
        F.nullif(members["metadata"], F.lit("null")).alias("metadata"),
        version.alias("schema_version"),
    )
    codes = F.when(F.col("malformed"), "malformed").otherwise(F.col("error_codes"))
    validated_df = records.upgrade(records_df).withColumn("error_codes", codes)
    return validated_df.withColumn(
        "record", F.when(~is_valid(), F.col("payload"))
    ).drop("payload", "malformed")


def outcome() -> Column:
    """Classify a validated message as ``loaded``, ``malformed``, ``unknown_version`` or ``invalid``."""
    codes = F.col("error_codes")
    return (
        F.when(is_valid(), "loaded")
        .when(codes.isin("malformed", "unknown_version"), codes)
        .otherwise("invalid")
    )
