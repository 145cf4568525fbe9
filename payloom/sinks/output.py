"""Writers that overwrite a job's previous output while protecting unrelated files."""

import re
from itertools import permutations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from payloom.errors import UnsafeOutputError
from payloom.sources import files

_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|\..*\.crc|\.spark-staging-.*|_[\w-]+(\.json)?|\w+=.*"
)


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer whose ``save()`` overwrites ``path`` with ``df``.

    To prevent data loss from a mistyped path, raise ``UnsafeOutputError`` if the location contains
    anything other than Spark output files.
    """
    unexpected = [
        name
        for name in files.names_in(df.sparkSession, path)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise UnsafeOutputError(
            f"{path} holds {unexpected[0]}, which is no job's output. Choose another location."
        )
    return df.write.mode("overwrite").options(
        path=path, partitionOverwriteMode="static"
    )


def partition_overwrite_writer(
    df: DataFrame, path: str, partition_column: str
) -> DataFrameWriter:
    """Return a dynamic partition overwrite writer that replaces only the partitions present in ``df``."""
    return (
        df.write.mode("overwrite")
        .options(path=path, partitionOverwriteMode="dynamic")
        .partitionBy(partition_column)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite the Parquet table at ``path`` with ``df``."""
    overwrite_writer(df, path).format("parquet").save()


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` with :func:`write_table` and read the table back."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``UnsafeOutputError`` if any path equals or is nested under another."""
    for inner, outer in permutations(
        [files.qualify_path(spark, path) + "/" for path in paths], 2
    ):
        if inner.startswith(outer):
            raise UnsafeOutputError(f"{inner} must not lie within {outer}")
