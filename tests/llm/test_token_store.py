"""Tests for Huffman coding and token store round trips."""

import heapq
import json
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payloom.errors import NotStoredError
from payloom.llm import queries
from payloom.llm.huffman import HuffmanCode, compute_limited_code_lengths
from payloom.llm.tasks import split_runs, lengths_to_offsets
from payloom.llm.token_store import read_token_store, write_token_store
from payloom.llm.tokenizing import Vocabulary
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    as_bytes,
    make_df,
    reference_token_ids,
    sample_documents,
)
from tests.support import assert_same_rows, sample_data, tuples_of

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


@settings(max_examples=40, deadline=None, database=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_codes_are_optimal(counts, max_bits):
    candidates = (
        candidate
        for candidate in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in candidate) <= 1
    )
    lengths = compute_limited_code_lengths(np.array(counts), max_bits)
    assert lengths.max() <= max_bits and sum(0.5 ** int(n) for n in lengths) == 1
    assert np.dot(lengths, counts) == min(
        np.dot(candidate, counts) for candidate in candidates
    )


def test_non_binding_length_limit_matches_huffman_cost():
    counts = np.random.default_rng(0).integers(50, 5000, 3000)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        cost += merged
        heapq.heappush(heap, merged)
    assert np.dot(compute_limited_code_lengths(counts, 25), counts) == cost
    with pytest.raises(ValueError, match="3000 ids"):
        compute_limited_code_lengths(counts, 11)


def test_codes_are_canonical():
    encoded, _, bit_offsets = HuffmanCode([3, 1, 0, 3, 2]).encode(
        np.array([1, 4, 0, 3]), np.array([0, 4])
    )
    assert (
        "".join(f"{byte:08b}" for byte in encoded)
        == "0" + "10" + "110" + "111" + "0000000"
    )
    assert bit_offsets.tolist() == [0, 1, 3, 6]


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 24), min_size=1, max_size=40), min_size=1, max_size=5
    ),
    st.integers(1, 9),
)
def test_block_encoding_round_trips(sequences, block_tokens):
    code = HuffmanCode(compute_limited_code_lengths(2 ** np.arange(25), 16))
    ids = np.concatenate(sequences)
    offsets = lengths_to_offsets(list(map(len, sequences)))
    encoded, _, bit_offsets = code.encode(ids, offsets)
    block_offsets = split_runs(offsets, block_tokens)[2]
    assert (
        code.decode(
            encoded, bit_offsets[block_offsets[:-1]], np.diff(block_offsets)
        ).tolist()
        == ids.tolist()
    )


def test_sample_round_trips_through_compressed_sorted_files(spark, tmp_path):
    documents = sorted(sample_documents())
    ids = [
        [*tokens, 0]
        for tokens in reference_token_ids(
            BYTE_LEVEL_TOKENIZER, (text for _, text in documents)
        )
    ]
    offsets = list(accumulate(map(len, ids), initial=0))
    expected = [
        (row[0], start, len(tokens), zlib.crc32(as_bytes(tokens)))
        for row, start, tokens in zip(documents, offsets, ids)
    ]
    assert (
        tuples_of(queries.stored_token_ids(spark, sample_data("sf0.01"), str(tmp_path)))
        == expected
    )

    part_files = sorted((tmp_path / "token_store" / "documents").glob("part-*"))
    assert (
        len(part_files) > 1
        and sum(path.stat().st_size for path in part_files) < 1.3 * offsets[-1]
    )
    assert [
        doc_id
        for path in part_files
        for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ] == list(dict(documents))
    assert (
        max(
            json.loads((tmp_path / "token_store" / "code.json").read_text())[
                "code_lengths"
            ]
        )
        == 18
    )


def test_edge_case_documents_round_trip_and_support_range_reads(spark, tmp_path):
    write_token_store(
        make_df(spark, EDGE_CASE_DOCUMENTS),
        str(tmp_path),
        Vocabulary.load(BYTE_LEVEL_TOKENIZER),
        0,
        block_tokens=16,
    )
    stored_rows = tuples_of(
        read_token_store(spark, str(tmp_path)), "start", "doc_id", "ids"
    )
    ids = reference_token_ids(
        BYTE_LEVEL_TOKENIZER, (text for _, text in EDGE_CASE_DOCUMENTS)
    )
    expected = [
        (doc_id, as_bytes([*tokens, 0]))
        for (doc_id, _), tokens in zip(EDGE_CASE_DOCUMENTS, ids)
    ]
    assert_same_rows([row[1:] for row in stored_rows], expected)
    assert [row[1] for row in stored_rows] == [
        None,
        None,
        -7,
        1,
        2,
        3,
        4,
        5,
        5,
        5,
        2**62,
    ]

    stream = b"".join(row[2] for row in stored_rows)
    for range_start, range_end in ((0, 1), (17, 400), (1024, 1040), (5, 5)):
        range_rows = tuples_of(
            read_token_store(spark, str(tmp_path), range_start, range_end),
            "start",
            "n_tokens",
            "ids",
        )
        assert (
            b"".join(row[2] for row in range_rows)
            == stream[4 * range_start : 4 * range_end]
        )
        assert all(
            stream[4 * start : 4 * (start + count)] == content
            for start, count, content in range_rows
        )


@pytest.mark.parametrize(
    "documents",
    [[], [(1, None), (2, "")]],
    ids=["no documents", "a single distinct id"],
)
def test_empty_and_single_symbol_stores_round_trip(spark, tmp_path, documents):
    with pytest.raises(NotStoredError):
        read_token_store(spark, str(tmp_path))
    write_token_store(
        make_df(spark, documents),
        str(tmp_path),
        Vocabulary.load(BYTE_LEVEL_TOKENIZER),
        end_id=3,
    )
    expected = [
        (doc_id, start, 1, as_bytes([3])) for start, (doc_id, _) in enumerate(documents)
    ]
    assert tuples_of(read_token_store(spark, str(tmp_path))) == expected
