"""Versioned data contracts, defined as named validation rules over columns.

Rules apply to *parsed rows*, which contain the typed canonical columns plus the original strings
of the parsed fields: ``raw_amount``, ``raw_currency``, ``raw_event_timestamp``, ``raw_status`` and
``raw_metadata``. Validation produces *validated rows* by adding ``error_codes``, the
comma-separated codes of the failed rules. Invalid data never raises an exception.
"""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.errors import UnknownContractError
from payloom.functions.amounts import is_number
from payloom.functions.json_text import is_json_object
from payloom.schema import PAYMENT_TYPES, SOURCE_SYSTEMS, STATUSES

Rules = Mapping[str, Column]

# Fields required by every version. Missing fields are reported in this order.
REQUIRED_FIELDS = (
    "source_system",
    "source_event_id",
    "customer_id",
    "amount",
    "currency",
    "event_timestamp",
    "status",
    "payment_type",
)
PARSED_FIELDS = ("amount", "currency", "event_timestamp", "status", "metadata")

_ALLOWED_VALUES = {
    "source_system": SOURCE_SYSTEMS,
    "status": STATUSES,
    "payment_type": PAYMENT_TYPES,
}

# Error categories, in reporting order.
_ERROR_CODE_ORDER = (
    "missing",
    "unparseable",
    "unmapped_status",
    "bad_enum",
    "amount_precision",
    "negative_amount",
    "bad_currency",
)


def raw_column_name(field: str) -> str:
    """Return the name of the column that holds the raw value of ``field`` in a parsed row."""
    return f"raw_{field}" if field in PARSED_FIELDS else field


def is_currency_code(column: str) -> Column:
    """Check whether ``column`` is exactly three letters. This is a format check, not a lookup of known codes."""
    return F.col(column).rlike(r"\A\p{L}{3}\z")


@cache
def _build_v1_rules() -> Rules:
    return {
        **{
            f"missing:{field}": F.isnull(raw_column_name(field))
            for field in REQUIRED_FIELDS
        },
        "unparseable:amount": F.isnull("amount") & ~is_number(F.col("raw_amount")),
        "unparseable:event_timestamp": F.isnull("event_timestamp")
        & F.isnotnull("raw_event_timestamp"),
        **{
            f"bad_enum:{field}": ~F.col(field).isin(*values)
            for field, values in _ALLOWED_VALUES.items()
        },
    }


@cache
def _build_v2_rules() -> Rules:
    return {
        **_build_v1_rules(),
        "unparseable:metadata": F.isnotnull("raw_metadata")
        & ~is_json_object(F.col("raw_metadata")),
        "amount_precision": F.isnull("amount") & is_number(F.col("raw_amount")),
        "negative_amount": F.col("amount") < 0,
        "bad_currency": ~is_currency_code("raw_currency"),
    }


CONTRACTS: dict[int, Callable[[], Rules]] = {1: _build_v1_rules, 2: _build_v2_rules}


def get_contract_rules(version: int) -> Rules:
    """Return a contract version's rules as a mapping of error code to failure condition."""
    if version not in CONTRACTS:
        raise UnknownContractError(
            f"Contract version {version!r} is not one of {sorted(CONTRACTS)}."
        )
    return CONTRACTS[version]()


def error_codes(rules: Rules) -> Column:
    """Return the comma-separated codes of the failed rules, or an empty string for a valid row."""
    sorted_codes = sorted(
        rules, key=lambda code: _ERROR_CODE_ORDER.index(code.partition(":")[0])
    )
    return F.concat_ws(",", *(F.when(rules[code], code) for code in sorted_codes))


def is_valid() -> Column:
    """Check whether a validated row passed every rule."""
    return F.col("error_codes") == ""


def split_valid_rejected(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated rows into valid and rejected DataFrames. Each row appears in exactly one."""
    return validated_df.filter(is_valid()), validated_df.filter(~is_valid())


def validation_count_aggs() -> dict[str, Column]:
    """Return the ``total``, ``valid`` and ``errors`` count aggregates for validated rows."""
    return {
        "total": F.count("*"),
        "valid": F.count_if(is_valid()),
        "errors": F.count_if(~is_valid()),
    }
