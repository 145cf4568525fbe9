"""Tests for benchmark contamination detection. All questions in this file are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from payloom.llm import bloom, decontamination, queries
from payloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    sample_documents,
)
from tests.support import assert_same_rows, sample_data, tuples_of

ITEM_SCHEMA = "item_id long, text string"
QUESTION = "{} buys {} {} of flour and gives {} {} to {}. How much flour does {} have left after meeting {}?"
ORIGINAL = QUESTION.format("Mara", "12", "kg", "3", "kg", "Tom", "Mara", "Tom")
PASSAGE = generate_text(50, 40)
BENCHMARK = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, PASSAGE),
    (3, "Name the longest river on earth."),
    (4, "1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 377, 610"),
    (5, "Is it true?"),
    (6, ""),
    (None, None),
]


def extract_words(text):
    return re.findall(r"[^\W\d_]+", text.lower())


def test_sample_contamination_flags_match_ngram_overlap(spark, natively):
    def extract_ngrams(text):
        words = extract_words(text)
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    items = pq.read_table(f"{sample_data('sf0.01')}/benchmark.parquet")[
        "text"
    ].to_pylist()
    benchmark_ngrams = set().union(*map(extract_ngrams, items))
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in sample_documents()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    flagged_df = natively(queries.benchmark_contamination(spark, sample_data("sf0.01")))
    assert_same_rows(tuples_of(flagged_df, "doc_id", "contaminated"), expected)


@pytest.mark.parametrize("blocks", [2**21, 1], ids=["roomy filter", "full filter"])
def test_templates_match_only_consistent_substitutions(
    spark, configure, monkeypatch, blocks
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(bloom, "_BLOCKS", blocks)
    words = PASSAGE.split()
    cases = {
        ORIGINAL: ([1], False),
        ORIGINAL.upper(): ([1], False),
        ORIGINAL.lower().replace(" ", " |\n"): ([1], False),
        PASSAGE.title(): ([2], False),
        QUESTION.format(
            "Élodie", "1,250.5", "pounds", "seven", "pounds", "Raj", "Élodie", "Raj"
        ): ([1], True),
        QUESTION.format("Ann", "9", "lb", "2", "lb", "Bo", "Bo", "Ann"): ([], False),
        QUESTION.format("Ann", "9", "lb", "2", "oz", "Bo", "Cy", "Di"): ([], False),
        QUESTION.format("Mara", "12", "kg", "3", "kg", "Tom", "Tom", "Mara"): (
            [1],
            False,
        ),
        QUESTION.format("9", "Ann", "Bo", "lb", "9", "2", "lb", "2"): ([], False),
        " ".join(words[5:18]): ([2], False),
        " ".join(words[5:17]): ([], False),
        " ".join([*words[:9], "inserted", *words[9:18]]): ([2], False),
        "name the longest river on earth": ([3], False),
        "name the longest river on mars": ([], False),
        BENCHMARK[4][1]: ([4], False),
        " ".join(map(str, range(100, 120))): ([], False),
        "Is it true?": ([], False),
    }
    documents_df = make_df(
        spark,
        [
            (i, f"{generate_text(i, 20)} {text} {generate_text(-i, 20)}")
            for i, text in enumerate(cases)
        ],
    )
    flagged_df = flag_contaminated(
        documents_df,
        find_contamination(documents_df, make_df(spark, BENCHMARK, ITEM_SCHEMA)),
    )
    actual = [
        row[1:]
        for row in tuples_of(flagged_df, "doc_id", "item_ids", "reparameterised")
    ]
    assert dict(zip(cases, actual)) == cases


def test_coincidentally_equal_numbers_do_not_prevent_matches(spark):
    fruit = "{} buys {} apples and {} pears and pays {} dollars. How much does each fruit cost?"
    pens = "{} sells {} red pens and {} blue pens to {}, then {} pads and {} clips. What does {} owe in all?"
    seats = "A hall has {} rows of {} seats and the school fills them with pupils"
    items = [
        (1, fruit.format("Tom", 2, 2, 10)),
        (2, pens.format("Mara", 4, 4, "Tom", 6, 7, "Tom")),
        (3, f"{seats.format(9, 9)} {generate_text(70, 30)}"),
    ]
    cases = {
        fruit.format("Ann", 3, 5, 16): ([1], True),
        fruit.format("Ann", 4, 4, 4): ([1], True),
        fruit.format("Ann", "three", "six", "six"): ([1], True),
        pens.format("Ann", 2, 3, "Bo", 5, 5, "Bo"): ([2], True),
        pens.format("Ann", 2, 3, "Bo", 5, 8, "Ann"): ([], False),
        pens.format("Ann", 2, 3, "Bo", 5, 8, "Cy"): ([], False),
        seats.format(5, 5): ([3], True),
        seats.format(5, 8): ([], False),
    }
    documents_df = make_df(
        spark,
        [
            (i, f"{generate_text(i, 20)} {text} {generate_text(-i, 20)}")
            for i, text in enumerate(cases)
        ],
    )
    flagged_df = flag_contaminated(
        documents_df,
        find_contamination(documents_df, make_df(spark, items, ITEM_SCHEMA)),
    )
    actual = [
        row[1:]
        for row in tuples_of(flagged_df, "doc_id", "item_ids", "reparameterised")
    ]
    assert dict(zip(cases, actual)) == cases


def test_boilerplate_counts_toward_matches_without_join_explosion(spark, monkeypatch):
    prefix = generate_text(60, 10)
    instruction = generate_text(61, 13)
    items = [
        (item_id, f"{prefix} {generate_text(100 + item_id, 20)}")
        for item_id in range(100)
    ]
    items += [
        (item_id, f"{instruction} {generate_text(100 + item_id, 20)}")
        for item_id in range(100, 110)
    ]
    items.append((110, f"{prefix} which ends in its own way {generate_text(62, 20)}"))
    documents = [
        (doc_id, f"{prefix} elsewhere {generate_text(500 + doc_id, 20)}")
        for doc_id in range(100)
    ]
    documents += [
        (100, f"{prefix} which ends in"),
        (101, f"{prefix} which ends"),
        (102, instruction),
    ]

    def spy_on_matches(*tables):
        matches_df = original_matches(*tables)
        match_counts.append(matches_df.count())
        return matches_df

    match_counts = []
    original_matches = decontamination._matches
    monkeypatch.setattr(decontamination, "_matches", spy_on_matches)
    findings_df = find_contamination(
        make_df(spark, documents), make_df(spark, items, ITEM_SCHEMA)
    )
    expected = [(100, 110, 13), *((102, item_id, 13) for item_id in range(100, 110))]
    assert_same_rows(
        tuples_of(findings_df, "doc_id", "item_id", "matched_tokens"), expected
    )
    assert match_counts[0] < 100


def test_drops_only_contaminated_rows_despite_duplicate_or_null_ids(spark):
    contaminated = [
        (5, ORIGINAL),
        (5, ORIGINAL),
        (None, PASSAGE),
        (9, f"{generate_text(4, 60_000)} {ORIGINAL}"),
    ]
    documents_df = make_df(spark, EDGE_CASE_DOCUMENTS + contaminated)
    findings_df = find_contamination(
        documents_df, make_df(spark, BENCHMARK, ITEM_SCHEMA)
    )
    expected = [(doc_id, False, 0.0) for doc_id, _ in EDGE_CASE_DOCUMENTS] + [
        (doc_id, True, 1.0) for doc_id, _ in contaminated
    ]
    assert_same_rows(
        tuples_of(
            flag_contaminated(documents_df, findings_df),
            "doc_id",
            "contaminated",
            "coverage",
        ),
        expected,
    )
    clean_df = drop_contaminated(documents_df, findings_df)
    assert clean_df.columns == documents_df.columns
    assert_same_rows(tuples_of(clean_df, "doc_id", "text"), EDGE_CASE_DOCUMENTS)


def test_empty_corpus_or_benchmark_returns_no_findings(spark):
    assert (
        find_contamination(
            make_df(spark, []), make_df(spark, BENCHMARK, ITEM_SCHEMA)
        ).count()
        == 0
    )
    assert (
        find_contamination(
            make_df(spark, [(1, ORIGINAL)]), make_df(spark, [], ITEM_SCHEMA)
        ).count()
        == 0
    )
