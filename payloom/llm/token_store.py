"""Storage for a corpus as Huffman-coded token ids, with random access by block.

A store is a directory with two entries:

``documents/``
    Files sorted by ``doc_id``, with one record per document: ``doc_id``, ``start`` (its token offset in the
    corpus), ``n_tokens``, ``bits`` (its codes, most significant bit first, zero-padded to a byte boundary) and
    ``checkpoints`` (the bit offset of each block of ``block_tokens`` ids). Records are stored as uncompressed
    Parquet, so Spark can commit the files on any file system and skip those that a read does not need.
``code.json``
    ``block_tokens``, ``n_tokens`` and the per-id code lengths that define the canonical Huffman code. It is
    written last, so its presence marks the store as complete.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.errors import NotStoredError
from payloom.llm.huffman import HuffmanCode, compute_limited_code_lengths
from payloom.llm.ordering import with_prefix_sums
from payloom.llm.tasks import (
    split_batches_by_size,
    split_runs,
    to_list_array,
    lengths_to_offsets,
    pack_binary_array,
    configure_python_tasks,
    unpack_binary_array,
)
from payloom.llm.tokenizing import TOKEN_ID_DTYPE, Vocabulary
from payloom.sources import files
from payloom.workspace import materialize, release

_ENCODED_SCHEMA = "doc_id long, n_tokens long, checkpoints array<long>, bits binary"
_ENCODED_BYTES_PER_BATCH = 2**20


def write_token_store(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    max_bits: int = 18,
    block_tokens: int = 256,
) -> None:
    """Tokenize the documents once, fit a corpus-wide Huffman code, and write them to the new directory ``path``.

    ``end_id`` is appended to each document, so a null or empty text has one token. Long texts span more blocks.
    Null ``doc_id`` values sort first, ties are broken by a content hash, and duplicate rows are preserved.
    Empty input produces an empty store.
    """
    spark = documents.sparkSession
    configure_python_tasks(spark)
    tokenize = partial(_tokenize, vocabulary=vocabulary, end_id=end_id)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    tokens = materialize(
        texts.mapInArrow(tokenize, "doc_id long, ids binary"), "tokens", "zstd"
    )
    code = HuffmanCode(compute_limited_code_lengths(_count_token_ids(tokens), max_bits))

    sort_key = F.struct(
        "doc_id",
        F.xxhash64("bits").alias("bits_hash"),
        F.monotonically_increasing_id().alias("serial"),
    )
    encoded = tokens.mapInArrow(
        partial(_encode, code=code, block_tokens=block_tokens), _ENCODED_SCHEMA
    )
    encoded = materialize(encoded.withColumn("key", sort_key), "coded", "none")
    release(tokens)

    sorted_docs, totals = with_prefix_sums(encoded, start=F.col("n_tokens"))
    sorted_docs.drop("key").write.parquet(
        files.join(path, "documents"), compression="none"
    )
    release(encoded)
    header = {
        "block_tokens": block_tokens,
        "n_tokens": totals["start"],
        "code_lengths": code.lengths.tolist(),
    }
    files.write_json(spark, files.join(path, "code.json"), header)


def read_token_store(
    spark: SparkSession, path: str, first: int = 0, end: int | None = None
) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32).

    With ``first`` or ``end``, only the ids in the corpus offset range ``[first, end)`` are returned, and only
    the blocks that contain them are decoded. ``start`` and ``n_tokens`` then describe the returned slice.
    """
    header = files.read_json(spark, files.join(path, "code.json"))
    if header is None:
        raise NotStoredError(f"There is no complete token store at {path}.")
    configure_python_tasks(spark)
    end = header["n_tokens"] if end is None else end
    start = F.col("start")
    slice_bounds = {
        "skip": F.greatest(first - start, F.lit(0)),
        "stop": F.least(end - start, "n_tokens"),
    }
    encoded = spark.read.schema(f"{_ENCODED_SCHEMA}, start long").parquet(
        files.join(path, "documents")
    )
    docs_in_range = (
        encoded.filter(start < end)
        .withColumns(slice_bounds)
        .filter(F.col("skip") < F.col("stop"))
    )
    decode = partial(
        _decode,
        code=HuffmanCode(header["code_lengths"]),
        block_tokens=header["block_tokens"],
    )
    return docs_in_range.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": pack_binary_array(*vocabulary.encode(batch["text"], end_id)),
            }
        )


def _count_token_ids(tokens: DataFrame) -> np.ndarray:
    """Return the corpus frequency of each token id. Each task, like the result, holds only one count per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in split_batches_by_size(batches, "ids"):
            counts = np.bincount(
                unpack_binary_array(batch["ids"], TOKEN_ID_DTYPE)[0],
                minlength=len(totals),
            )
            counts[: len(totals)] += totals
            totals = counts
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    totals = dict(partial_counts.groupBy("id").sum("count").collect())
    return np.array(
        [totals.get(token_id, 0) for token_id in range(max(totals, default=0) + 1)]
    )


def _encode(
    batches: Iterator[pa.RecordBatch], code: HuffmanCode, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "ids"):
        ids, offsets = unpack_binary_array(batch["ids"], TOKEN_ID_DTYPE)
        content, byte_offsets, bit_offsets = code.encode(ids, offsets)
        rows, _, block_offsets = split_runs(offsets, block_tokens)
        checkpoints = bit_offsets[block_offsets[:-1]] - 8 * byte_offsets[rows]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "checkpoints": to_list_array(
                    checkpoints, lengths_to_offsets(np.bincount(rows))
                ),
                "bits": pack_binary_array(content, byte_offsets),
            }
        )


def _decode(
    batches: Iterator[pa.RecordBatch], code: HuffmanCode, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "bits", _ENCODED_BYTES_PER_BATCH):
        content, byte_offsets = unpack_binary_array(batch["bits"])
        skip = batch["skip"].to_numpy()
        stop = batch["stop"].to_numpy()
        skipped_blocks, offset_in_block = np.divmod(skip, block_tokens)
        offsets = lengths_to_offsets(offset_in_block + stop - skip)
        rows, block_indices, block_offsets = split_runs(offsets, block_tokens)

        first_blocks = (
            lengths_to_offsets(batch["checkpoints"].value_lengths().to_numpy())[:-1]
            + skipped_blocks
        )
        checkpoints = (
            batch["checkpoints"]
            .flatten()
            .to_numpy()[first_blocks[rows] + block_indices]
        )
        ids = code.decode(
            content, checkpoints + 8 * byte_offsets[rows], np.diff(block_offsets)
        )
        sliced_ids = np.concatenate(
            [
                ids[start:end]
                for start, end in zip(offsets[:-1] + offset_in_block, offsets[1:])
            ]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "start": batch["start"].to_numpy() + skip,
                "n_tokens": stop - skip,
                "ids": pack_binary_array(sliced_ids, lengths_to_offsets(stop - skip)),
            }
        )
