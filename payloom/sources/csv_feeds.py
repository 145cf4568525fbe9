"""Parallel reader for CSV feed files of any size.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot know whether it is
inside a quoted field. This module reads files as plain text lines, split into blocks. Each line, and therefore each
block, defines a quote state transition. Composing the block transitions, which needs only one row per block,
gives the start state of every block.
"""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from payloom.functions.arrays import array_literal
from payloom.functions.csv_text import ends_inside_quotes
from payloom.operators.projection import union_all
from payloom.workspace import materialize, materialize_with_metrics

# Quotes inside a field are escaped by doubling. No other character, including backslash or NUL, is an escape.
QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_BLOCK_KEY = ["file", "block"]


def read_csv_records(
    spark: SparkSession, paths: Mapping[str, str], multiline: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files into two DataFrames: the first line of each file, and all records.

    ``paths`` maps each source system to a file or directory. Both results have ``source_system``, ``file``,
    ``position`` (increasing within a file) and the raw ``line`` with its quoting intact. Records may end in LF
    or CRLF, and empty lines between records are skipped. If ``multiline`` is false, every line break ends a
    record, so an unclosed quote corrupts only its own line.
    """
    source = F.col("source_system")
    line = F.col("line")
    has_quote = F.col("line").contains('"')
    raw_lines = union_all(
        spark.read.text(path, lineSep="\n").select(
            F.lit(source_system).alias("source_system"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        )
        for source_system, path in paths.items()
    )
    transitions = {
        "quoted": has_quote,
        "opens": has_quote & ends_inside_quotes(line),
        "stays_open": ~has_quote | ends_inside_quotes(F.concat(F.lit('"'), line)),
    }
    lines, metrics = materialize_with_metrics(
        raw_lines.withColumns(transitions),
        "lines",
        with_breaks=F.collect_set(F.when(F.col("opens"), source)),
        with_split_files=F.collect_set(F.when(F.col("block") > 0, source)),
    )

    def normalize_lines(df: DataFrame) -> DataFrame:
        stripped = F.when(
            line.endswith("\r"), F.left(line, F.length(line) - 1)
        ).otherwise(line)
        return df.filter(~line.isin("", "\r")).select(
            "source_system", "file", "position", stripped.alias("line")
        )

    records = lines.withColumn("position", F.struct("block", "place"))
    headers = (
        normalize_lines(records)
        .groupBy("source_system", "file")
        .agg(F.min(F.struct("position", "line")).alias("first"))
    )
    if multiline and metrics["with_breaks"]:
        has_split_files = not set(metrics["with_breaks"]).isdisjoint(
            metrics["with_split_files"]
        )
        multiline_index = _find_multiline_record_lines(
            lines.filter(source.isin(metrics["with_breaks"])), has_split_files
        )
        records = _merge_multiline_records(
            records, materialize(multiline_index, "broken-records")
        )
    return headers.select("source_system", "file", "first.*"), normalize_lines(records)


def _merge_multiline_records(lines: DataFrame, multiline_index: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record. Other lines are shuffled only if ``multiline_index`` is large."""
    grouped = lines.join(multiline_index, ["file", "place"]).groupBy(
        "source_system", "file", "closed_before"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("position", "line")))
    merged = grouped.agg(
        F.min("position").alias("position"),
        F.array_join(sorted_lines["line"], "\n").alias("line"),
    )
    return union_all([lines.join(multiline_index, ["file", "place"], "anti"), merged])


def _find_multiline_record_lines(lines: DataFrame, has_split_files: bool) -> DataFrame:
    """Return the ``file`` and ``place`` of every line that belongs to a multiline record.

    Records are keyed by ``closed_before``, the position of the last preceding transition that ended outside quotes.
    Only lines with a quote can change the state, so transitions are limited to those lines and each block's start.
    """
    block_bounds = lines.groupBy(*_BLOCK_KEY).agg(
        (F.min("place") - 1).alias("place"), F.max("place").alias("last_place")
    )
    block_starts = block_bounds.withColumns(
        {"quoted": F.lit(False), "opens": F.lit(False), "stays_open": F.lit(True)}
    )
    transitions = union_all(
        [
            block_starts,
            lines.filter("quoted").select(
                *_BLOCK_KEY, "place", "quoted", "opens", "stays_open"
            ),
        ]
    )
    transitions = _compose_quote_transitions(
        transitions.withColumn("position", F.struct("block", "place")),
        _BLOCK_KEY,
        "place",
    )
    if has_split_files:
        transitions = transitions.join(
            _compute_block_start_states(transitions), _BLOCK_KEY
        )
    else:
        transitions = transitions.withColumns(
            {"starts_open": F.lit(False), "closed_before": F.lit(None)}
        )

    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("place")
    is_open = _is_quote_open_after(F.col("starts_open"))
    closed_position = F.max(F.when(~is_open, F.col("position"))).over(
        _preceding_rows_window(block_window)
    )
    line_ranges = transitions.select(
        "file",
        is_open.alias("is_open"),
        F.coalesce(closed_position, "closed_before").alias("closed_before"),
        F.when(F.col("quoted"), F.col("place"))
        .otherwise(F.col("place") + 1)
        .alias("first"),
        F.coalesce(
            F.lead("place").over(block_window), F.first("last_place").over(block_window)
        ).alias("last"),
    )
    line_ids = F.explode(F.sequence("first", "last")).alias("place")
    return (
        line_ranges.filter("is_open")
        .select("file", "closed_before", line_ids)
        .distinct()
    )


def _compute_block_start_states(transitions: DataFrame) -> DataFrame:
    """Return whether each block starts inside quotes, and the last preceding position that ended outside them."""
    aggregations = []
    for starts_open, state_col, closed_col in (
        (False, "opens", "closed_from_outside"),
        (True, "stays_open", "closed_from_inside"),
    ):
        open_after = _is_quote_open_after(F.lit(starts_open))
        aggregations.append(F.max_by(open_after, "place").alias(state_col))
        aggregations.append(
            F.max(F.when(~open_after, F.col("position"))).alias(closed_col)
        )
    blocks = _compose_quote_transitions(
        transitions.groupBy(*_BLOCK_KEY).agg(*aggregations), ["file"], "block"
    )

    file_window = Window.partitionBy("file").orderBy("block")
    block_states = blocks.withColumn(
        "starts_open",
        F.lag(_is_quote_open_after(F.lit(False)), 1, False).over(file_window),
    )
    closed_position = F.when(
        F.col("starts_open"), F.col("closed_from_inside")
    ).otherwise(F.col("closed_from_outside"))
    return block_states.select(
        *_BLOCK_KEY,
        "starts_open",
        F.max(closed_position)
        .over(_preceding_rows_window(file_window))
        .alias("closed_before")
    )


def _compose_quote_transitions(
    transitions: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Cumulatively compose the transitions in each partition. Each one preserves, toggles or overwrites the state."""
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    with_parity = transitions.withColumn(
        "flipped", F.count_if(opens & ~stays_open).over(running_window) % 2 == 1
    )
    forced_state = F.when(opens == stays_open, opens != F.col("flipped"))
    return with_parity.withColumn(
        "forced", F.last(forced_state, ignorenulls=True).over(running_window)
    )


def _is_quote_open_after(starts_open: Column) -> Column:
    """Return whether a quote is open after a transition, given the partition's initial state ``starts_open``.

    Requires the columns added by :func:`_compose_quote_transitions`.
    """
    return F.coalesce("forced", starts_open) != F.col("flipped")


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def list_csv_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """List the ``source_system``, ``file`` and URL-decoded ``path`` of each file :func:`read_csv_records` reads.

    Zero-byte files produce no rows when read, so they can only be detected by listing.
    """
    entries = [
        {"source_system": source_system, "file": file, "path": unquote(file)}
        for source_system, path in paths.items()
        for file in (
            uri.replace(":///", ":/", 1) for uri in spark.read.text(path).inputFiles()
        )
    ]
    return spark.range(1).select(
        F.inline(
            array_literal(
                entries, "struct<source_system:string,file:string,path:string>"
            )
        )
    )
