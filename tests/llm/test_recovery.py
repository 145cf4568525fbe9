"""Tests that corpus operators return the same results when shuffle files are lost during execution."""

import pytest

from payloom.llm import queries, syncmers
from tests.lost_workers import losing_workers
from tests.support import assert_same_rows, sample_data, tuples_of


def successive_documents(spark, data_dir):
    return syncmers.compare_with_next(
        queries.read_corpus_table(spark, data_dir)
    ).select("doc_id", "near_next")


@pytest.mark.parametrize(
    "query",
    [
        queries.balanced_shards,
        queries.packed_sequences,
        queries.stored_token_ids,
        queries.token_counts,
        queries.near_duplicate_classes,
        queries.url_verdicts,
        queries.secret_spans,
        queries.benchmark_contamination,
        queries.predicted_languages,
        successive_documents,
    ],
)
def test_worker_loss_does_not_change_results(spark, query):
    expected = tuples_of(query(spark, sample_data("sf0.001")))
    with losing_workers(spark):
        assert_same_rows(tuples_of(query(spark, sample_data("sf0.001"))), expected)
