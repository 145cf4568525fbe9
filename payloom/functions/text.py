"""String expression helpers shared by ingestion and analytics."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_non_empty(column: str) -> Column:
    """Return a filter condition for rows where ``column`` is neither null nor an empty string."""
    return F.col(column) != ""


def recode(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``text`` in ``mapping``, matching case and whitespace exactly. Unmapped values become null."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), text
    )


def counterparty_label() -> Column:
    """Return the counterparty label used in reports: its name, or its ID if the name is null."""
    return F.coalesce("counterparty_name", "counterparty_id")


def normalize_name(name: Column | str) -> Column:
    """Lowercase ``name``, trim surrounding spaces and collapse repeated spaces."""
    return F.regexp_replace(F.trim(F.lower(name)), " {2,}", " ")


def weighted_mode(value_col: str, weight_col: str) -> Column:
    """Aggregate to the value with the highest weight, breaking ties by the smallest value in code point order."""
    return F.min(F.struct(F.negative(weight_col), value_col))[value_col]


def fingerprint(*columns: Column) -> Column:
    """Return the SHA-256 hex digest of the given string columns.

    Each value is length-prefixed, so embedded separators and nulls cannot cause collisions.
    """
    null_marker = F.lit(-1)
    parts = [
        part
        for column in columns
        for part in (F.coalesce(F.octet_length(column), null_marker), column)
    ]
    return F.sha2(F.concat_ws(":", *parts), 256)


def deterministic_uuid(*columns: Column) -> Column:
    """Derive a UUID-formatted string from ``columns`` that is stable across task retries and reruns."""
    digest = F.substring(fingerprint(*columns), 1, 32)
    for position in (9, 14, 19, 24):
        digest = F.overlay(digest, F.lit("-"), position, 0)
    return digest
