"""Load delivered CSV files with varying headers and report record counts for each file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.amounts import exact_sum, money_sum
from payloom.ingest import feeds
from payloom.ingest.contracts import is_valid, split_valid_rejected
from payloom.ingest.csv_delivery import read_landing_folder
from payloom.ingest.landed_files import (
    extract_aligned_lines,
    inspect_headers,
    record_count,
)
from payloom.operators.projection import union_all
from payloom.plans.load import Destination, with_load_columns, stage, write_outputs
from payloom.schema import STORED_EVENT
from payloom.sinks.dead_letters import as_dead_letters
from payloom.sinks.event_table import LoadMode
from payloom.sinks.output import store
from payloom.workspace import run_concurrently, working_tables


@working_tables()
def load_files(
    delivered: DataFrame, destination: Destination, mode: LoadMode = "replace"
) -> DataFrame:
    """Load the usable files in ``delivered`` and return the per-file counts written to ``file_counts``.

    Rejected files are written to ``quarantine`` in full, with the names of their missing columns. Invalid
    records in accepted files become dead letters that include their source file and original line.
    """
    inspected = inspect_headers(delivered)
    rejected_files = inspected.filter("refused").select(
        *delivered.columns, "missing_columns", record_count().alias("records")
    )
    return _load(
        delivered, rejected_files, extract_aligned_lines(inspected), destination, mode
    )


@working_tables()
def load_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    destination: Destination,
    mode: LoadMode = "replace",
) -> DataFrame:
    """Like :func:`load_files`, for files of any size in ``<landing_dir>/<source_system>/``.

    A file's path is its ``file_id``. Rejected files are left in place and listed in ``quarantine``.
    """
    return _load(*read_landing_folder(spark, landing_dir), destination, mode)


def _load(
    delivered: DataFrame,
    rejected_files: DataFrame,
    lines: DataFrame,
    destination: Destination,
    mode: LoadMode,
) -> DataFrame:
    quarantined, (staged, load_counts) = run_concurrently(
        delivered.sparkSession,
        lambda: store(rejected_files, destination.path("quarantine")),
        lambda: stage(
            with_load_columns(feeds.validate_lines(lines)), STORED_EVENT.names
        ),
    )
    valid, rejected = split_valid_rejected(staged)
    write_outputs(
        valid.select(*STORED_EVENT.names),
        as_dead_letters(rejected),
        load_counts,
        destination,
        mode,
        "files",
    )

    file_key = ["file_id", "source_system"]
    audit_rows = union_all(
        [
            delivered.select(*file_key),
            quarantined.select(*file_key, "records", F.lit(True).alias("refused")),
            staged.select(
                *file_key,
                F.lit(1).alias("records"),
                F.when(is_valid(), F.col("amount")).alias("loaded")
            ),
        ]
    )
    file_counts = audit_rows.groupBy(*file_key).agg(
        (F.count("refused") > 0).alias("refused"),
        exact_sum("records").alias("total"),
        F.count("loaded").alias("valid"),
        (exact_sum("records") - F.count("loaded")).alias("errors"),
        money_sum("loaded").alias("valid_amount"),
    )
    return store(file_counts, destination.path("file_counts"))
