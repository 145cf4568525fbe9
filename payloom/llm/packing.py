"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., JACM 2006)."""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payloom.llm.tasks import (
    split_batches_by_size,
    split_runs,
    pack_binary_array,
    configure_python_tasks,
)
from payloom.llm.tokenizing import Vocabulary

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TEXT_BYTES_PER_POOL = 128 * 2**20
_SEQUENCES_PER_POOL = 2**36


class SumOfSquaresPacker:
    """Online bin packer that minimises the sum of squared open-bin counts per gap (remaining capacity).

    This keeps many different gap sizes available, so later items are likely to find an exact fit. Ties are
    broken by tightest fit. Space left in open bins at the end is wasted, so once the combined bin capacity
    reaches the ``total`` length of all items, a new bin is opened only if an item fits in no existing bin.
    """

    _NO_BIN = 2**50
    _LAST_RESORT = 2**40

    def __init__(self, capacity: int, total: float = math.inf):
        self.capacity, self.total = capacity, total
        self.bins = 0
        self._open: defaultdict[int, list[int]] = defaultdict(list)
        # Change in the objective when a bin is removed from or added to each gap size. New and full bins are excluded.
        self._leaving = np.full(capacity + 1, self._NO_BIN)
        self._entering = np.ones(capacity + 1, np.int64)
        self._leaving[capacity] = self._entering[0] = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item of ``length`` to a bin, and return the bin index and the item's offset within it."""
        gap_after = int(
            (
                self._leaving[length:] + self._entering[: self.capacity - length + 1]
            ).argmin()
        )
        gap = gap_after + length
        if gap == self.capacity:
            bin_index = self.bins
            self.bins += 1
            if self.bins * self.capacity >= self.total:
                self._leaving[self.capacity] = self._LAST_RESORT
        else:
            bin_index = self._open[gap].pop()
            self._reprice(gap)
        if gap_after:
            self._open[gap_after].append(bin_index)
            self._reprice(gap_after)
        return bin_index, self.capacity - gap

    def _reprice(self, gap: int) -> None:
        count = len(self._open[gap])
        self._leaving[gap] = 1 - 2 * count if count else self._NO_BIN
        self._entering[gap] = 2 * count + 1


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    documents_per_pool: int = 20_000,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, ``ids`` (little-endian uint32), ``sequence_id`` and ``offset`` (contiguous from 0).

    ``end_id`` is appended to every document, so a null or empty text produces one token. Only documents longer
    than ``capacity`` are split, into full-length pieces and a remainder. Duplicate rows and rows with null ids
    are packed normally, and empty input returns no rows.

    Pieces are hash-partitioned into pools bounded by count and size. Each pool is packed independently, ordered by
    descending length and then id. A task streams its pool and keeps only the indices of open sequences in memory.
    Larger pools pack slightly more efficiently. The result is independent of the input partitioning.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    configure_python_tasks(documents.sparkSession)
    num_documents, text_bytes = documents.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    num_pools = (
        max(
            num_documents // documents_per_pool,
            (text_bytes or 0) // _TEXT_BYTES_PER_POOL,
        )
        + 1
    )
    split_documents = partial(
        _split_into_pieces, vocabulary=vocabulary, capacity=capacity, end_id=end_id
    )
    sort_columns = ["pool", F.desc("length"), "doc_id", "piece", "spread"]
    pool_window = Window.partitionBy("pool").orderBy(*sort_columns[1:])
    pool_window = pool_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        documents.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(split_documents, _PIECE_SCHEMA)
        .withColumn("spread", F.xxhash64("doc_id", "piece", "ids"))
        .withColumn("pool", F.pmod("spread", F.lit(num_pools)).cast("int"))
        .repartitionById(num_pools, "pool")
        .withColumn("total", F.sum("length").over(pool_window))
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(
            partial(_place_pieces, capacity=capacity),
            f"{_PIECE_SCHEMA}, sequence_id long, offset long",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Combine packed ``pieces`` into one row per sequence, with concatenated ``ids`` and ordered ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        ids, offsets = vocabulary.encode(batch["text"], end_id)
        row_indices, piece_indices, piece_offsets = split_runs(offsets, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids": pack_binary_array(ids, piece_offsets),
            }
        )


def _place_pieces(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    packer = None
    for batch in split_batches_by_size(batches, "ids"):
        packer = packer or SumOfSquaresPacker(capacity, batch["total"][0].as_py())
        bin_indices, offsets = np.array(
            [packer.place(length) for length in batch["length"].to_pylist()], np.int64
        ).T
        sequence_ids = batch["pool"][0].as_py() * _SEQUENCES_PER_POOL + bin_indices
        pieces = batch.drop_columns(["spread", "pool", "total"])
        yield pieces.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )
