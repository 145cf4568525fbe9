"""Read directories of CSV files with headers into aligned feed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.errors import FeedError
from payloom.ingest.landed_files import align_records, header_layout, inspect_headers
from payloom.operators.running import (
    RunningAggregate,
    detect_hot_keys,
    with_running_aggregates,
)
from payloom.sources import files
from payloom.sources.csv_feeds import list_csv_files, read_csv_records
from payloom.sources.feeds import FEEDS
from payloom.workspace import materialize, materialize_with_metrics


def read_csv_feeds(
    spark: SparkSession, input_dir: str, multiline: bool = True
) -> DataFrame:
    """Read the CSV feeds as aligned lines, each with its ``file``, original ``line`` and ``ragged`` flag.

    A feed is a single file or a directory, and columns are resolved against each file's own header. A missing feed
    or column raises ``FeedError``.
    """
    paths = {
        feed.source_system: files.join(input_dir, feed.file_name) for feed in FEEDS
    }
    for source_system, path in paths.items():
        if not files.exists(spark, path):
            raise FeedError(
                f"The {source_system} feed is missing: there is nothing at {path}."
            )
    first_lines_df, records_df = read_csv_records(spark, paths, multiline)

    headers_df, metrics = materialize_with_metrics(
        inspect_headers(first_lines_df.withColumnRenamed("line", "content")),
        "headers",
        sources=F.collect_set("source_system"),
        refusal=F.min(F.when(F.col("refused"), F.struct("file", "missing_columns"))),
    )
    headerless_feeds = [
        feed for feed in FEEDS if feed.source_system not in metrics["sources"]
    ]
    if metrics["refusal"] or headerless_feeds:
        path, missing_columns = metrics["refusal"] or (
            paths[headerless_feeds[0].source_system],
            headerless_feeds[0].columns,
        )
        raise FeedError(f"The header of {path} lacks {', '.join(missing_columns)}.")

    layouts_df = headers_df.select(
        "file", F.col("position").alias("header_at"), *header_layout(F.col("expected"))
    )
    return align_records(
        records_df.join(layouts_df, "file").filter("position > header_at"),
        keep=["file"],
    )


def read_landing_folder(
    spark: SparkSession, landing_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read ``<landing_dir>/<source_system>/`` and return all files, rejected files, and accepted files' aligned lines.

    Rejected files include their ``missing_columns`` and ``records`` count. Lines include their ``record_no``.
    """
    sources = [
        name
        for name in files.names_in(spark, landing_dir)
        if not name.startswith(("_", "."))
    ]
    if not sources:
        raise FeedError(f"Nothing has landed in {landing_dir}.")
    paths = {
        source_system: files.join(landing_dir, source_system)
        for source_system in sources
    }
    first_lines_df, records_df = read_csv_records(spark, paths)
    files_df = list_csv_files(spark, paths).withColumnRenamed("path", "file_id")
    headers_df = files_df.join(
        first_lines_df.select("file", F.col("line").alias("content")), "file", "left"
    ).fillna("")
    inspected_df = materialize(inspect_headers(headers_df), "headers")
    records_df = materialize(records_df, "records")

    counts_df = records_df.groupBy("file").agg((F.count("*") - 1).alias("records"))
    rejected_df = (
        inspected_df.filter("refused").join(counts_df, "file", "left").fillna(0)
    )
    running_aggs = {"record_no": RunningAggregate(F.sum, F.lit(1))}
    numbered_df = with_running_aggregates(
        records_df,
        ["file"],
        ["position"],
        running_aggs,
        detect_hot_keys(records_df, ["file"]),
    )
    layouts_df = inspected_df.filter("NOT refused").select(
        "file", "file_id", *header_layout(F.col("expected"))
    )
    # Materialize first so that the records of one large file can be split across join tasks.
    accepted_df = materialize(numbered_df.filter("record_no > 0"), "records").join(
        layouts_df, "file"
    )
    return (
        inspected_df,
        rejected_df.select("file_id", "source_system", "missing_columns", "records"),
        align_records(accepted_df, keep=["file_id", "record_no"]),
    )
