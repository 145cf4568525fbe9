"""Parse and validate delivered CSV files, each with its own header.

Each file is a row with ``file_id``, ``source_system``, ``content`` and ``landed_at``. Files are parsed
independently, so a malformed file or record never affects another.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.csv_text import split_csv_cells, csv_header, split_csv_records
from payloom.ingest import feeds
from payloom.operators.projection import with_columns_evaluated_once
from payloom.sources.feeds import FEEDS, Feed


def inspect_headers(files_df: DataFrame) -> DataFrame:
    """Compare each file's ``header`` with its feed's ``expected`` column names, using exact matching.

    Adds ``missing_columns``, ``added_columns`` and ``refused``. A file is rejected if it is missing a column
    or comes from an unknown source. For an unknown source, ``expected`` and both lists are null.
    """
    expected_columns = feeds.switch_on_feed(
        {feed: F.lit(list(feed.columns)) for feed in FEEDS}
    )
    missing_columns = F.array_except("expected", "header")
    return with_columns_evaluated_once(
        files_df, header=csv_header("content"), expected=expected_columns
    ).withColumns(
        {
            "missing_columns": missing_columns,
            "added_columns": F.array_except("header", "expected"),
            "refused": F.isnull("expected") | (F.array_size(missing_columns) > 0),
        }
    )


def record_count() -> Column:
    """Count a file's data records, excluding the header."""
    return F.greatest(F.size(split_csv_records("content")) - 1, F.lit(0)).cast("long")


def scan_cells(files_df: DataFrame) -> DataFrame:
    """Return one row per file, data record and distinct header name, with the value in ``cell``.

    Duplicate header names resolve to the last occurrence. A cell is null only if the record is too short.
    Extra cells are dropped, and ``ragged`` flags records whose column count differs from the header's.
    """
    header = F.col("header")
    with_header_df = with_columns_evaluated_once(
        files_df, header=csv_header("content")
    ).withColumn("names", F.array_distinct(header))
    records_df = _with_cells(
        _split_records(with_header_df, F.col("names"), keep=["file_id", "names"])
    )
    return records_df.select(
        "*", F.inline(F.arrays_zip("names", "places")).alias("column_name", "place")
    ).select(
        "file_id",
        "record_no",
        "column_name",
        F.get("cells", F.col("place")).alias("cell"),
        "ragged",
    )


def extract_aligned_lines(inspected_df: DataFrame) -> DataFrame:
    """Extract the records of accepted files as aligned feed lines.

    Each includes its ``file_id``, ``record_no``, ``ragged`` flag and original text as ``line``.
    """
    accepted_df = inspected_df.filter(~F.col("refused"))
    records_df = _split_records(
        accepted_df, F.col("expected"), keep=["file_id", "source_system"]
    )
    return align_records(records_df, keep=["file_id", "record_no"])


def header_layout(column_names: Column) -> list[Column]:
    """Return ``places`` (the last index of each name in ``header``) and ``width`` (the header's column count)."""
    column_count = F.size("header")
    indices = F.transform(
        column_names,
        lambda name: (column_count - F.array_position(F.reverse("header"), name)).cast(
            "int"
        ),
    )
    return [indices.alias("places"), column_count.alias("width")]


def align_records(records_df: DataFrame, keep: list[str]) -> DataFrame:
    """Align records that have a ``source_system``, a ``line`` and the :func:`header_layout` of their feed's columns."""

    def get_cell(feed: Feed, name: str) -> Column:
        return F.get("cells", F.get("places", list(feed.columns).index(name)))

    return feeds.align_mixed_feeds(
        _with_cells(records_df), get_cell, keep=[*keep, "ragged", "line"]
    )


def _split_records(
    files_df: DataFrame, column_names: Column, keep: list[str]
) -> DataFrame:
    """Explode files into one row per data record, with its ``record_no``, ``line`` and header layout."""
    layouts_df = files_df.select(*keep, "content", *header_layout(column_names))
    lines_df = layouts_df.select(
        *keep,
        "places",
        "width",
        F.posexplode(split_csv_records("content")).alias("record_no", "line")
    )
    return lines_df.filter(F.col("record_no") > 0).withColumn(
        "record_no", F.col("record_no").cast("long")
    )


def _with_cells(records_df: DataFrame) -> DataFrame:
    parsed_df = with_columns_evaluated_once(
        records_df, cells=split_csv_cells(F.col("line"))
    )
    return parsed_df.withColumn("ragged", F.size("cells") != F.col("width"))
