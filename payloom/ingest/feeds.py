"""Convert feed lines into validated canonical events.

Lines are first *aligned*: their raw string columns are renamed to the matching event columns. All
feeds then share one schema and one query plan, in which ``source_system`` selects the timestamp format
and status mapping. The larger expressions do not depend on the input, so they are built once and cached.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.amounts import parse_amount
from payloom.functions.text import deterministic_uuid, named, recode
from payloom.ingest.contracts import (
    error_codes,
    is_currency_code,
    is_valid,
    get_contract_rules,
    raw_column_name,
)
from payloom.operators.projection import union_all, with_columns_evaluated_once
from payloom.schema import LATEST_VERSION
from payloom.sources.feeds import FEEDS, Feed
from payloom.sources.tables import read_table, stream_table

# All possible error codes for a feed line with the correct column count.
FEED_ERROR_CODES = (
    "unparseable:amount",
    "unparseable:event_timestamp",
    "unmapped_status",
    "amount_precision",
    "negative_amount",
    "bad_currency",
)

_ALIGNED_FIELDS = tuple(
    dict.fromkeys(field for feed in FEEDS for field in feed.columns.values())
)


def switch_on_feed(values_by_feed: Mapping[Feed, Column]) -> Column:
    """Select the value for the row's feed, or null if the feed is not in ``values_by_feed``."""
    source_system = F.col("source_system")
    first_case, *other_cases = [
        (source_system == feed.source_system, value)
        for feed, value in values_by_feed.items()
    ]
    return reduce(lambda acc, case: acc.when(*case), other_cases, F.when(*first_case))


def align_feed(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Align one feed to the shared schema. Null cells become empty strings; other columns (e.g. ``row_id``) pass through."""
    return lines_df.select(
        *(named(name) for name in lines_df.columns if name not in feed.columns),
        *_build_aligned_columns(feed)
    )


@cache
def _build_aligned_columns(feed: Feed) -> tuple[Column, ...]:
    empty_string = F.lit("")
    null_string = F.lit(None).cast("string")
    cells = {
        field: F.coalesce(named(name), empty_string)
        for name, field in feed.columns.items()
    }
    return (
        F.lit(feed.source_system).alias("source_system"),
        *(
            cells.get(field, null_string).alias(raw_column_name(field))
            for field in _ALIGNED_FIELDS
        ),
    )


def align_mixed_feeds(
    df: DataFrame, get_cell: Callable[[Feed, str], Column], keep: Sequence[str]
) -> DataFrame:
    """Align rows from multiple feeds, identified by ``source_system``. ``get_cell`` looks up a cell by header name."""
    empty_string = F.lit("")
    cells: dict[str, dict[Feed, Column]] = {field: {} for field in _ALIGNED_FIELDS}
    for feed in FEEDS:
        for name, field in feed.columns.items():
            cells[field][feed] = F.coalesce(get_cell(feed, name), empty_string)
    aligned_columns = {
        raw_column_name(field): switch_on_feed(cells[field]) for field in cells
    }
    return with_columns_evaluated_once(df, **aligned_columns).select(
        *keep, "source_system", *aligned_columns
    )


def union_feeds(read_feed: Callable[[Feed], DataFrame]) -> DataFrame:
    """Load each feed with ``read_feed``, align it and union the results. Duplicates are preserved."""
    return union_all(align_feed(read_feed(feed), feed) for feed in FEEDS)


def read_feed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed tables in ``data_dir`` as aligned lines, including ``row_id`` and ``landed_at``."""
    return union_feeds(lambda feed: read_table(spark, data_dir, feed.table))


def read_feed_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming equivalent of :func:`read_feed_tables`."""
    return union_feeds(lambda feed: stream_table(spark, data_dir, feed.table))


def normalize(lines_df: DataFrame) -> DataFrame:
    """Parse aligned lines into canonical values. No rows are dropped; unparseable values become null."""
    constants = {
        "raw_metadata": F.lit(None).cast("string"),
        "schema_version": F.lit(LATEST_VERSION),
    }
    return with_columns_evaluated_once(
        lines_df, **_build_canonical_columns()
    ).withColumns(constants)


@cache
def _build_canonical_columns() -> Mapping[str, Column]:
    raw_timestamp = F.col("raw_event_timestamp")
    raw_status = F.col("raw_status")
    return {
        "amount": parse_amount(F.col("raw_amount")),
        "currency": F.upper("raw_currency"),
        "event_timestamp": switch_on_feed(
            {feed: feed.parse_time(raw_timestamp) for feed in FEEDS}
        ),
        "status": switch_on_feed(
            {feed: recode(raw_status, feed.statuses) for feed in FEEDS}
        ),
        "payment_type": switch_on_feed(
            {feed: F.lit(feed.payment_type) for feed in FEEDS}
        ),
    }


def validate(normalized_df: DataFrame) -> DataFrame:
    """Validate normalized lines against the latest contract, adding ``error_codes``.

    A line with the wrong column count gets only ``ragged_row``, since its values may be in the wrong columns.
    """
    codes = _line_error_codes()
    if "ragged" in normalized_df.columns:
        codes = F.when(F.col("ragged"), "ragged_row").otherwise(codes)
    return with_columns_evaluated_once(normalized_df, error_codes=codes)


@cache
def _line_error_codes() -> Column:
    """Build the feed error codes, adding an unmapped status rule and validating currency after uppercasing."""
    feed_rules = {
        "unmapped_status": F.isnull("status"),
        "bad_currency": ~is_currency_code("currency"),
    }
    return error_codes({**get_contract_rules(LATEST_VERSION), **feed_rules})


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Normalize and validate aligned lines."""
    return validate(normalize(lines_df))


def get_valid_events(lines_df: DataFrame) -> DataFrame:
    """Return the aligned lines that pass validation as canonical events."""
    return validate_lines(lines_df).filter(is_valid())


def with_event_id(lines_df: DataFrame) -> DataFrame:
    """Add an ``event_id`` derived from the line's feed, raw values and, if available, position in the feed.

    Rows that share an ID are therefore duplicates, and IDs are stable across reruns.
    """
    position_columns = tuple(
        name for name in ("row_id", "file_id", "record_no") if name in lines_df.columns
    )
    return lines_df.withColumn("event_id", _derive_event_id(position_columns))


@cache
def _derive_event_id(place: tuple[str, ...]) -> Column:
    raw_columns = [
        F.col(raw_column_name(field)) for field in ("source_system", *_ALIGNED_FIELDS)
    ]
    return deterministic_uuid(*raw_columns, F.concat_ws("/", *place))


def with_rejected_record(validated_df: DataFrame) -> DataFrame:
    """Add a ``record`` column with each rejected line's raw values as JSON, keyed by the feed's header names."""
    return validated_df.withColumn("record", _serialize_rejected_record())


@cache
def _serialize_rejected_record() -> Column:
    def build_raw_struct(feed: Feed) -> Column:
        return F.struct(
            *(
                F.col(raw_column_name(field)).alias(name)
                for name, field in feed.columns.items()
            )
        )

    return F.when(
        ~is_valid(),
        switch_on_feed({feed: F.to_json(build_raw_struct(feed)) for feed in FEEDS}),
    )
