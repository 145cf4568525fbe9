"""Utilities for Python code in Spark tasks: shipping the library to executors and bounding Arrow batch sizes."""

import io
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import SparkSession

from payloom.sources import files
from payloom.workspace import create_temp_dir

BATCH_BYTES = 2 * 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def configure_python_tasks(spark: SparkSession) -> None:
    """Configure a session to run the library's Python tasks.

    Lowers the Arrow batch size from Spark's 64 MB default unless the user has set it, because each task holds
    several off-heap copies of a batch. The setting is not restored, since results are evaluated lazily.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors when running from a source directory that they may not have."""
    package = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = files.join(create_temp_dir(spark, "library"), "payloom-tasks.zip")
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _contexts_with_library.add(spark.sparkContext)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices whose ``column`` holds at most ``limit`` bytes plus one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert consecutive run ``lengths`` to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def unpack_binary_array(
    values: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat, zero-copy ``dtype`` view of non-null string or binary values, along with their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    elements = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return elements, (offsets - offsets[0]) // elements.itemsize


def pack_binary_array(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat ``elements`` and ``offsets``. Inverse of :func:`unpack_binary_array`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * elements.itemsize),
        pa.py_buffer(elements),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(
    elements: np.ndarray, offsets: np.ndarray | Sequence[int]
) -> pa.Array:
    """Build an Arrow list array from flat ``elements`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def split_runs(
    offsets: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each run into parts of ``max_length`` plus a remainder. Return run indices, part indices and offsets."""
    part_counts = -(-np.diff(offsets) // max_length)
    run_indices = np.repeat(np.arange(len(part_counts)), part_counts)
    part_indices = (
        np.arange(len(run_indices)) - lengths_to_offsets(part_counts)[run_indices]
    )
    return (
        run_indices,
        part_indices,
        np.append(offsets[run_indices] + part_indices * max_length, offsets[-1]),
    )
