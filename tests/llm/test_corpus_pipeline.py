"""Tests for the corpus pipeline, from raw documents to packed sequences."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from payloom.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    as_bytes,
    make_df,
    reference_token_ids,
    generate_text,
    sample_documents,
)
from tests.support import sample_data, tuples_of

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def data_dir(spark, tmp_path):
    make_df(
        spark, [(1, generate_text(70, 30))], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_affects_only_targeted_documents(spark, data_dir):
    # The token is a fake test credential.
    targeted_documents = [
        (10, generate_text(10, 200)),
        (11, f"{generate_text(10, 200)} kalo"),
        (12, f"{generate_text(12, 50)} {generate_text(70, 30)}"),
        (13, f"{generate_text(13, 50)} token=abcdef12"),
        (14, "12345 !!!"),
    ]
    rows = [
        (doc_id, text, "aa" if doc_id else None, None, None)
        for doc_id, text in EDGE_CASE_DOCUMENTS + targeted_documents
    ]
    documents_df = make_df(spark, rows, DOCUMENT_SCHEMA)
    # Document -7 is filtered out because its few words do not match its language label.
    expected_ids = [
        [4, 5, 5, 5, 10, 11, 12, 13, 2**62, None],
        [4, 5, 5, 10, 12, 13, 2**62, None],
        [4, 5, 5, 10, 13, 2**62, None],
        [4, 5, 5, 10, 13, 2**62, None],
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_ids):
        output_df = materialize(stage(spark, documents_df, data_dir), name)
        assert output_df.dtypes == documents_df.dtypes
        assert [doc_id for (doc_id,) in tuples_of(output_df, "doc_id")] == expected
        documents_df = output_df

    redacted = f"{generate_text(13, 50)} [REDACTED]"
    assert tuples_of(documents_df.filter("doc_id = 13"), "text", "n_chars") == [
        (redacted, len(redacted))
    ]
    chunks = dict(
        tuples_of(
            corpus_pipeline.STAGES[-1][1](spark, documents_df, data_dir),
            "doc_id",
            "ids",
        )
    )
    assert set(chunks) == set(expected_ids[-1])
    assert chunks[13] == as_bytes(
        [*reference_token_ids("word_bpe_49k.json", [redacted])[0], 1]
    )


def test_deduplicates_and_decontaminates_sample_with_minimal_loss(spark):
    texts = dict(sample_documents())
    items = pq.read_table(f"{sample_data('sf0.01')}/benchmark.parquet")[
        "text"
    ].to_pylist()
    clean_texts = {
        text for text in texts.values() if not any(item in text for item in items)
    }
    packed_df = corpus_pipeline.run(spark, sample_data("sf0.01"))
    output_texts = [
        texts[doc_id]
        for (doc_id,) in tuples_of(packed_df.filter("piece = 0"), "doc_id")
    ]
    assert (
        len(set(output_texts)) == len(output_texts)
        and set(output_texts) <= clean_texts
        and len(output_texts) >= 0.97 * len(clean_texts)
    )


def test_empty_input_returns_no_rows(spark, data_dir):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0
