"""Tests for token counting and the token count cache."""

from pyspark.sql import functions as F

from payloom.llm import queries
from payloom.llm.token_counts import count_tokens
from payloom.llm.tokenizing import Vocabulary
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    reference_token_ids,
    sample_documents,
)
from tests.support import assert_same_rows, sample_data, tuples_of

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def reference_token_counts(documents):
    ids = reference_token_ids(BYTE_LEVEL_TOKENIZER, (text for _, text in documents))
    return [
        (doc_id, len((text or "").encode()), len(tokens))
        for (doc_id, text), tokens in zip(documents, ids)
    ]


def test_sample_counts_match_reference_tokenizer(spark):
    expected = [
        (*row, row[2] > 1024) for row in reference_token_counts(sample_documents())
    ]
    assert_same_rows(
        tuples_of(queries.token_counts(spark, sample_data("sf0.01"))), expected
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def get_counts(documents):
        return tuples_of(
            count_tokens(
                make_df(spark, documents),
                Vocabulary.load(BYTE_LEVEL_TOKENIZER),
                str(tmp_path),
            )
        )

    def count_cache_entries():
        return spark.read.parquet(str(tmp_path)).count()

    assert get_counts([]) == []
    assert_same_rows(
        get_counts(EDGE_CASE_DOCUMENTS),
        [(*row, False) for row in reference_token_counts(EDGE_CASE_DOCUMENTS)],
    )
    num_distinct_texts = len({text or "" for _, text in EDGE_CASE_DOCUMENTS})
    assert count_cache_entries() == num_distinct_texts

    cache_hits = [(*row, True) for row in reference_token_counts(EDGE_CASE_DOCUMENTS)]
    new_documents = [(20, "word"), (21, "word")]
    assert_same_rows(
        get_counts(EDGE_CASE_DOCUMENTS + new_documents),
        cache_hits + [(20, 4, 1, False), (21, 4, 1, False)],
    )
    assert count_cache_entries() == num_distinct_texts + 1

    (partition,) = tmp_path.glob("tokenizer=*")
    spark.read.parquet(str(partition)).write.mode("append").parquet(str(partition))
    assert_same_rows(get_counts(EDGE_CASE_DOCUMENTS), cache_hits)


def test_cache_is_keyed_by_tokenizer_and_normalized_text(spark, tmp_path):
    documents = make_df(spark, [(1, "Hello   World"), (2, "HELLO   WORLD")])
    for name, expected in ((BYTE_LEVEL_TOKENIZER, 4), ("word_bpe_49k.json", 2)):
        counts_df = count_tokens(
            documents, Vocabulary.load(name), str(tmp_path), normalize=F.lower
        )
        assert tuples_of(counts_df) == [
            (1, 13, expected, False),
            (2, 13, expected, False),
        ]
    assert spark.read.parquet(str(tmp_path)).count() == 2
