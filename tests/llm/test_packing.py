"""Tests for sum-of-squares bin packing of token sequences."""

import math
import random
import zlib
from collections import Counter, defaultdict

from payloom.llm import queries
from payloom.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from payloom.llm.tokenizing import Vocabulary
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    as_bytes,
    make_df,
    reference_token_ids,
    generate_text,
    sample_documents,
)
from tests.support import assert_same_rows, sample_data, tuples_of

WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"


def reference_chunks(documents, capacity):
    for (doc_id, _), token_ids in zip(
        documents,
        reference_token_ids(WORD_LEVEL_TOKENIZER, (text for _, text in documents)),
    ):
        ids_with_eos = [*token_ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids_with_eos), capacity)):
            chunk = ids_with_eos[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), as_bytes(chunk)


def check_contiguous_packing(chunks):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in tuples_of(
        chunks, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 12)

    rng, packer, gaps = random.Random(0), SumOfSquaresPacker(12), [12]
    for length in rng.choices(range(1, 13), k=300):
        candidates = [
            [*gaps[:i], gap - length, *gaps[i + 1 :]]
            for i, gap in enumerate(gaps)
            if gap >= length
        ]
        bin_index, offset = packer.place(length)
        assert offset == 12 - gaps[bin_index] and gaps[bin_index] >= length
        gaps[bin_index] -= length
        assert sum_of_squares(gaps) == min(map(sum_of_squares, candidates))
        gaps += [12] * (gaps[-1] < 12)


def test_sample_packing_is_lossless_and_near_optimal(spark):
    packed = queries.packed_sequences(spark, sample_data("sf0.01")).toArrow()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(sample_documents(), 4096)
    ]
    assert_same_rows(
        tuples_of(packed, "doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    sequence_lengths = check_contiguous_packing(packed)
    assert max(sequence_lengths) <= 4096 and len(sequence_lengths) <= 1.01 * math.ceil(
        sum(sequence_lengths) / 4096
    )


def test_packs_edge_cases_identically_regardless_of_partitioning(spark):
    documents = (
        EDGE_CASE_DOCUMENTS
        + [(10, "a " * 63), (11, "a " * 64)]
        + [(20 + n, generate_text(n, n)) for n in range(20)]
    )

    def pack(df):
        return pack_documents(
            df,
            Vocabulary.load(WORD_LEVEL_TOKENIZER),
            capacity=64,
            end_id=1,
            documents_per_pool=10,
        )

    packed = pack(make_df(spark, documents)).toArrow()
    expected = list(reference_chunks(documents, 64))
    assert_same_rows(
        tuples_of(packed, "doc_id", "piece", "start", "length", "ids"), expected
    )
    assert max(check_contiguous_packing(packed)) == 64
    assert tuples_of(
        pack(make_df(spark, reversed(documents)).repartition(3))
    ) == tuples_of(packed)
    assert tuples_of(pack(make_df(spark, []))) == []

    sequences = {
        row[0]: row[1:]
        for row in tuples_of(assemble_sequences(spark.createDataFrame(packed)))
    }
    for sequence_id, offset, doc_id, ids in tuples_of(
        packed, "sequence_id", "offset", "doc_id", "ids"
    ):
        content, doc_ids, offsets = sequences[sequence_id]
        assert (
            content[4 * offset :].startswith(ids)
            and doc_ids[offsets.index(offset)] == doc_id
        )
