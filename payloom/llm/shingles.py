"""Compute the word shingles of a corpus and prune those that cannot affect a similarity join.

A shingle unique to one text never appears in an intersection, so only the number of such shingles per text is
needed. Identifying them requires a global count of every shingle. Texts are hash-partitioned into *chunks* and
shingles into *buckets*, both of a fixed expected size. Per-chunk counts are merged by bucket, and totals above
one are joined back to the chunks. This pre-aggregation shuffles a shingle once per chunk, regardless of frequency.
"""

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from payloom.llm.tasks import (
    split_batches_by_size,
    to_list_array,
    lengths_to_offsets,
    configure_python_tasks,
)
from payloom.workspace import materialize, release

_TEXT_BYTES_PER_CHUNK = 4 * 2**20
_TEXT_BYTES_PER_BUCKET = 6 * 2**20


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``width`` words
    produces a single shingle of all its words, and a text with no words produces none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(word_lists.value_lengths().to_numpy())
    ]
    encoded = words.dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
    padded = np.insert(
        word_hashes[encoded.indices.to_numpy()[is_word]],
        np.repeat(offsets[1:], width - 1),
        0,
    )
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)

    word_counts = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(word_counts)) * (width - 1)
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        distinct(hashes[start:end].view(np.int64))
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate ``values``. For hashes, sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def find_shared_shingles(
    texts: DataFrame, text_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Materialize ``set_id``, ``size``, ``shared`` and ``family`` for distinct texts (``set_id``, ``text``).

    ``size`` is a text's shingle count. ``shared`` lists the shingles that may also occur in other texts, rarest first,
    in a globally consistent order. ``family`` is a MinHash of the rarer ones, which tends to match for similar
    texts but not for texts that share only boilerplate. A text with too few shared shingles to reach
    ``threshold`` with any other text gets an empty list and a null family.
    """
    configure_python_tasks(texts.sparkSession)
    num_chunks = text_bytes // _TEXT_BYTES_PER_CHUNK + 1
    num_buckets = text_bytes // _TEXT_BYTES_PER_BUCKET + 1
    chunked_df = texts.select(
        "set_id", "text", F.pmod(F.xxhash64("set_id"), F.lit(num_chunks)).alias("chunk")
    )
    by_chunk = chunked_df.groupBy("chunk")

    def count_shingles(chunk: pa.Table) -> pa.Table:
        return _count_chunk_shingles(chunk, width, num_buckets)

    def filter_shingles(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        return _filter_shared_shingles(chunk, totals, width, num_buckets, threshold)

    counts_df = by_chunk.applyInArrow(
        count_shingles, "chunk long, bucket long, keys array<int>, counts array<int>"
    )
    totals_df = counts_df.groupBy("bucket").applyInArrow(
        _merge_bucket_counts, "chunk long, cells array<long>, totals array<long>"
    )
    shared_counts_df = materialize(totals_df, "repeated-shingles", "zstd")
    filtered_df = by_chunk.cogroup(shared_counts_df.groupBy("chunk")).applyInArrow(
        filter_shingles, "set_id long, size long, shared array<long>, family long"
    )
    sets_df = materialize(filtered_df, "shingle-sets")
    release(shared_counts_df)
    return sets_df


def _shingle_and_bucket_chunk(
    chunk: pa.Table, width: int, num_buckets: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return a chunk's shingle sets and each shingle's counter cell, which packs a bucket and a 32-bit key.

    A cell collision can at worst mark unique shingles as shared, which adds work but does not affect overlaps.
    """
    sets = [
        hashes
        for batch in split_batches_by_size(chunk.to_batches(), "text")
        for hashes in shingle_sets(batch["text"], width)
    ]
    shingles = np.concatenate(sets)
    return sets, ((shingles >> 32) * num_buckets >> 32 << 32) | (shingles & 0xFFFFFFFF)


def _count_chunk_shingles(chunk: pa.Table, width: int, num_buckets: int) -> pa.Table:
    cells, counts = np.unique(
        _shingle_and_bucket_chunk(chunk, width, num_buckets)[1], return_counts=True
    )
    bucket_ids, lengths = np.unique(cells >> 32, return_counts=True)
    return pa.table(
        {
            "chunk": pa.repeat(chunk["chunk"][0], len(bucket_ids)),
            "bucket": bucket_ids,
            "keys": to_list_array(cells.astype(np.int32), lengths_to_offsets(lengths)),
            "counts": to_list_array(
                counts.astype(np.int32), lengths_to_offsets(lengths)
            ),
        }
    )


def _merge_bucket_counts(bucket: pa.Table) -> pa.Table:
    keys = pc.list_flatten(bucket["keys"]).to_numpy()
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(
        key_indices, pc.list_flatten(bucket["counts"]).to_numpy()
    ).astype(np.int64)[key_indices]
    is_shared = totals > 1
    offsets = lengths_to_offsets(is_shared)[
        lengths_to_offsets(pc.list_value_length(bucket["keys"]).to_numpy())
    ]
    cells = (bucket["bucket"][0].as_py() << 32) | keys[is_shared].view(
        np.uint32
    ).astype(np.int64)
    columns = {
        "chunk": bucket["chunk"],
        "cells": to_list_array(cells, offsets),
        "totals": to_list_array(totals[is_shared], offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _filter_shared_shingles(
    chunk: pa.Table,
    shared_counts: pa.Table,
    width: int,
    num_buckets: int,
    threshold: Fraction,
) -> pa.Table:
    sets, cells = _shingle_and_bucket_chunk(chunk, width, num_buckets)
    shared_cells, shared_totals = (
        shared_counts[name].combine_chunks().flatten() for name in ("cells", "totals")
    )
    frequencies = (
        shared_totals.take(pc.index_in(cells, shared_cells)).fill_null(1).to_numpy()
    )
    sizes = np.array([len(shingles) for shingles in sets], np.int64)

    shared_sets, min_hashes = [], []
    for shingles, frequency in zip(
        sets, np.split(frequencies, lengths_to_offsets(sizes)[1:-1])
    ):
        num_shared = np.count_nonzero(frequency > 1)
        min_overlap = max(ceil(threshold * len(shingles)), 1)
        if num_shared < min_overlap:
            shared_sets.append(shingles[:0])
            min_hashes.append(None)
            continue
        frequency_order = np.argsort(frequency, kind="stable")
        shared_sets.append(shingles[frequency_order[-num_shared:]])
        is_rare_shared = (frequency > 1) & (
            frequency <= 2 * frequency[frequency_order[-min_overlap]]
        )
        min_hashes.append(int(shingles[is_rare_shared][0]))

    shared = to_list_array(
        np.concatenate(shared_sets),
        lengths_to_offsets([len(shingles) for shingles in shared_sets]),
    )
    family = pa.array(min_hashes, pa.int64())
    return pa.table(
        {"set_id": chunk["set_id"], "size": sizes, "shared": shared, "family": family}
    )
