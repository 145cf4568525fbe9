"""Temporary storage for intermediate tables, and concurrent execution of independent Spark actions.

Intermediate tables are stored under ``spark.checkpoint.dir``, which every executor can access. A job
that has written one can therefore recover from executor loss without recomputing from scratch.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from payloom.errors import JobError
from payloom.sources import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temp_dir_by_table: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_tables: ContextVar[list[DataFrame] | None] = ContextVar(
    "made_in_block", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise JobError(
        "Set spark.checkpoint.dir to a folder that all executors can read and write."
    )


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create an empty temporary directory that is deleted when the application exits."""
    temp_dir = files.join(shared_root(spark), f"payloom-{label}-{uuid.uuid4().hex}")
    file_system, path = files.resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return temp_dir


def output_path(spark: SparkSession, output_dir: str | None, *names: str) -> str:
    """Return a path under ``output_dir``, or under a new temporary directory if none is given."""
    return files.join(output_dir or create_temp_dir(spark, "output"), *names)


def materialize(rows: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back to truncate the lineage."""
    spark = rows.sparkSession
    temp_dir = create_temp_dir(spark, label)
    rows.write.parquet(files.join(temp_dir, "rows"), compression=compression)
    table = spark.read.schema(rows.schema).parquet(files.join(temp_dir, "rows"))
    return _register_temp_table(table, temp_dir)


def materialize_result(job: Callable[[], DataFrame], label: str) -> DataFrame:
    """Call :func:`materialize` on the result of ``job``, then delete the temporary tables the job created."""
    with working_tables():
        table = materialize(job(), label)
        temp_dir = _temp_dir_by_table.pop(table)
    return _register_temp_table(table, temp_dir)


def _register_temp_table(table: DataFrame, temp_dir: str) -> DataFrame:
    _temp_dir_by_table[table] = temp_dir
    if (created_tables := _scoped_tables.get()) is not None:
        created_tables.append(table)
    return table


def materialize_with_metrics(
    rows: DataFrame, label: str, compression: str = "snappy", **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute aggregate ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label, compression), observation.get


def release(*tables: DataFrame) -> None:
    """Delete temporary tables that will not be read again. Only accepts results of :func:`materialize`."""
    for table in tables:
        file_system, path = files.resolve_hadoop_path(
            table.sparkSession, _temp_dir_by_table.pop(table)
        )
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


@contextmanager
def working_tables() -> Iterator[None]:
    """On exit, delete all temporary tables created within the block, even if it raises."""
    created_tables: list[DataFrame] = []
    token = _scoped_tables.set(created_tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        release(*(table for table in created_tables if table in _temp_dir_by_table))


@contextmanager
def shuffles_freed_early(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete each query's shuffle files on completion instead of at garbage collection.

    Use this when every step materializes its output, so no shuffle is read twice.
    """
    previous = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first exception, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
