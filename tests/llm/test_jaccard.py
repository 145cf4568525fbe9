"""Tests for the Jaccard similarity join against a brute-force, all-pairs reference."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payloom.llm import jaccard, queries, shingles
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    sample_documents,
)
from tests.support import assert_same_rows, sample_data, tuples_of


def extract_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_edges(shingle_sets, threshold):
    for (a, first), (b, second) in combinations(enumerate(shingle_sets), 2):
        if (
            first
            and min(len(first), len(second))
            >= float(threshold) * max(len(first), len(second)) - 1
        ):
            overlap = len(first & second)
            if overlap and (
                similarity := Fraction(overlap, len(first) + len(second) - overlap)
            ) >= Fraction(threshold):
                yield a, b, float(similarity)


def reference_clusters(documents, width, threshold):
    shingle_sets = [extract_shingles(text, width) for _, text in documents]
    clusters = [{i} for i in range(len(shingle_sets))]
    for a, b, _ in brute_force_edges(shingle_sets, threshold):
        if clusters[a] is not clusters[b]:
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    return [
        (
            doc_id,
            len(shingle_set),
            min(
                (documents[i][0] for i in members if documents[i][0] is not None),
                default=None,
            ),
        )
        for (doc_id, _), shingle_set, members in zip(documents, shingle_sets, clusters)
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"edit{rng.randrange(3)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build clusters and chains of near-duplicates above and below the threshold, plus texts sharing boilerplate."""
    rng, texts = random.Random(0), []
    for seed, num_copies in enumerate([120, 30, 5, 2, 2, 2]):
        texts += [
            apply_random_edits(generate_text(seed, 60), rng, rng.randint(0, 4))
            for _ in range(num_copies)
        ]
    texts.append(generate_text(10, 80))
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], rng, 1))
    texts += [
        f"{generate_text(11, 50)} {generate_text(100 + suffix_len, suffix_len)}"
        for suffix_len in range(25)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("abAÉé \t\n\x0b\x1c\xa0", max_size=20),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 4),
)
def test_hashing_preserves_shingle_overlap(texts, width):
    hashed = [
        set(hashes.tolist())
        for hashes in shingles.shingle_sets(pa.array(texts, pa.string()), width)
    ]
    unhashed = [extract_shingles(text, width) for text in texts]
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in unhashed] for b in unhashed
    ]


def test_sample_clusters_match_reference(spark):
    actual = tuples_of(queries.near_duplicate_classes(spark, sample_data("sf0.01")))
    assert_same_rows(actual, reference_clusters(sample_documents(), 4, "0.85"))


def test_clusters_are_exact_across_many_chunks_buckets_and_groups(spark, monkeypatch):
    monkeypatch.setattr(shingles, "_TEXT_BYTES_PER_CHUNK", 9_000)
    monkeypatch.setattr(shingles, "_TEXT_BYTES_PER_BUCKET", 7_000)
    documents = make_near_duplicate_corpus()
    actual = tuples_of(
        jaccard.find_similarity_components(
            make_df(spark, documents), 4, 0.85, group_size=6
        )
    )
    assert_same_rows(actual, reference_clusters(documents, 4, "0.85"))


def test_returns_each_similar_pair_of_distinct_texts_once(spark):
    documents = make_near_duplicate_corpus()
    canonical_ids = sorted(
        {text: doc_id for doc_id, text in reversed(documents)}.values()
    )
    shingle_sets = [
        extract_shingles(documents[doc_id][1], 3) for doc_id in canonical_ids
    ]
    expected = [
        (canonical_ids[a], canonical_ids[b], similarity)
        for a, b, similarity in brute_force_edges(shingle_sets, "0.8")
    ]
    assert_same_rows(
        tuples_of(
            jaccard.find_similar_pairs(make_df(spark, documents), 3, 0.8, group_size=6)
        ),
        expected,
    )


def test_large_near_duplicate_cluster_avoids_quadratic_group_comparisons(
    spark, monkeypatch
):
    pair_counts = []
    original_open_groups = jaccard.open_groups

    def spy_on_open_groups(pairs, *args, **kwargs):
        pair_counts.append(pairs.count())
        return original_open_groups(pairs, *args, **kwargs)

    monkeypatch.setattr(jaccard, "open_groups", spy_on_open_groups)
    documents = [
        (doc_id, f"{generate_text(0, 100)} copy{doc_id}") for doc_id in range(2000)
    ]
    components_df = jaccard.find_similarity_components(
        make_df(spark, documents), group_size=20
    )
    assert set(tuples_of(components_df, "component_id")) == {(0,)}
    assert sum(pair_counts) <= 2 * 2000 / 20


def test_handles_edge_cases_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(23)]
    boundary_rows = [
        (10, " ".join(words)),
        (11, " ".join(words[:20]).upper()),
        (12, " ".join(words[4:])),
    ]
    short_rows = [
        (13, "one two"),
        (14, "ONE\n two "),
        (15, "one two three"),
        (16, "É"),
        (17, "é"),
        (None, "word"),
    ]
    documents = (
        EDGE_CASE_DOCUMENTS
        + boundary_rows
        + short_rows
        + [(18, EDGE_CASE_DOCUMENTS[-1][1] + " more")]
    )
    expected = reference_clusters(documents, 4, "0.85")
    assert {
        (11, 17, 10),
        (12, 16, 12),
        (14, 1, 13),
        (17, 1, 17),
        (None, 1, 4),
        (2, 0, 2),
    } <= set(expected)
    assert_same_rows(
        tuples_of(
            jaccard.find_similarity_components(make_df(spark, documents), 4, 0.85)
        ),
        expected,
    )

    deduplicated_df = jaccard.drop_near_duplicates(make_df(spark, documents), 4, 0.85)
    assert deduplicated_df.columns == make_df(spark, []).columns
    canonical_rows = {
        row
        for row, (doc_id, _, component_id) in zip(documents, expected)
        if doc_id == component_id
    }
    assert_same_rows(tuples_of(deduplicated_df, "doc_id", "text"), list(canonical_rows))


def test_handles_empty_input_and_rejects_invalid_parameters(spark):
    assert tuples_of(jaccard.find_similarity_components(make_df(spark, []))) == []
    for width, threshold in ((0, 0.8), (5, 0), (5, 1.1)):
        with pytest.raises(ValueError):
            jaccard.find_similarity_components(make_df(spark, []), width, threshold)


def test_duplicates_map_to_smallest_id(spark):
    duplicates = [(9, "Word"), (None, "Word"), (8, "")]
    expected = [(doc_id, doc_id) for doc_id, _ in EDGE_CASE_DOCUMENTS] + [
        (9, 4),
        (None, 4),
        (8, 8),
    ]
    assert_same_rows(
        tuples_of(
            jaccard.find_duplicate_representatives(
                make_df(spark, EDGE_CASE_DOCUMENTS + duplicates)
            )
        ),
        expected,
    )
    assert jaccard.find_duplicate_representatives(make_df(spark, [])).count() == 0
