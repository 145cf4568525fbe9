"""Tests for closed syncmers, document fingerprinting and positional matching."""

import pytest
from pyspark.sql import functions as F

from payloom.llm.syncmers import (
    CHARACTER_PATTERN,
    SyncmerScheme,
    compare_with_edits,
    compare_with_next,
    fingerprint_documents,
    locate_passages,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_df, generate_text
from tests.support import assert_same_rows, rows_of, tuples_of


@pytest.mark.parametrize(
    "scheme",
    [SyncmerScheme(), SyncmerScheme(k=5, s=3, symbol=CHARACTER_PATTERN)],
    ids=["words", "characters"],
)
def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, scheme):
    text = f"{generate_text(0, 300)} {'la ' * 20}"
    symbols = (
        list(text.replace(" ", ""))
        if scheme.symbol == CHARACTER_PATTERN
        else text.split()
    )
    smers = [symbols[i : i + scheme.s] for i in range(len(symbols) - scheme.s + 1)]
    smer_hashes = [
        row[0] for row in spark.createDataFrame(smers).select(F.xxhash64("*")).collect()
    ]
    windows = [
        smer_hashes[i : i + scheme.k - scheme.s + 1]
        for i in range(len(symbols) - scheme.k + 1)
    ]
    expected = [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]

    (row,) = rows_of(fingerprint_documents(make_df(spark, [(1, text)]), scheme))
    assert [anchor["position"] for anchor in row["anchors"]] == expected
    assert (
        max(next_pos - pos for pos, next_pos in zip(expected, expected[1:]))
        <= scheme.k - scheme.s
    )


def test_locates_passages_regardless_of_surrounding_text(spark):
    passage = generate_text(7, 60)
    documents = [
        (1, f"{generate_text(1, 25)} {passage} {generate_text(2, 15)}\n{passage}"),
        (2, generate_text(3, 200)),
        (3, None),
    ]
    passages_df = make_df(
        spark, [(9, passage), (9, passage), (8, "")], "passage_id long, text string"
    )
    matches = rows_of(locate_passages(make_df(spark, documents * 2), passages_df))
    locations = sorted(
        (row["doc_id"], row["passage_id"], row["start"] - row["passage_start"])
        for row in matches
    )
    assert locations == [(1, 9, 25), (1, 9, 100)]
    (passage_row,) = rows_of(fingerprint_documents(make_df(spark, [(9, passage)])))
    assert {row["n_anchors"] for row in matches} == {len(passage_row["anchors"])}


def test_similarity_reflects_fraction_of_unchanged_text(spark, natively):
    words = generate_text(0, 3000).split()
    edits = [
        (
            prefix_len,
            " ".join(words[:prefix_len] + generate_text(1, 3000 - prefix_len).split()),
        )
        for prefix_len in (0, 1500, 2700, 3000)
    ]
    original_df = fingerprint_documents(
        make_df(
            spark,
            [(doc_id, generate_text(0, 3000)) for doc_id, _ in [*edits, (-1, None)]],
        )
    )
    edited_df = original_df.join(
        spark.createDataFrame(edits, "doc_id long, edited_text string"),
        "doc_id",
        "left",
    )
    actual = [
        similarity
        for _, similarity in tuples_of(
            natively(compare_with_edits(edited_df)), "doc_id", "near_edited"
        )
    ]
    assert actual == pytest.approx([0, 0, 1 / 3, 9 / 11, 1], abs=0.03)


def test_compare_with_next_handles_edge_cases_and_wraps_around(spark, natively):
    rows = rows_of(natively(compare_with_next(make_df(spark, EDGE_CASE_DOCUMENTS))))
    assert [row["doc_id"] for row in rows] == [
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
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in rows],
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS],
    )
    for row, next_row in zip(rows, rows[1:] + rows[:1]):
        assert row["next_text"] == next_row["text"]
        assert bool(row["fingerprint"]) == bool(row["text"].strip())
        assert row["near_next"] == (row["text"].strip() == next_row["text"].strip())


def test_handles_single_document_empty_input_and_invalid_scheme(spark):
    assert tuples_of(
        compare_with_next(make_df(spark, [(1, "alone")])), "next_text", "near_next"
    ) == [("alone", 1.0)]
    assert (
        tuples_of(compare_with_next(make_df(spark, [])))
        == tuples_of(fingerprint_documents(make_df(spark, [])))
        == []
    )
    with pytest.raises(ValueError):
        SyncmerScheme(k=3, s=3)
