"""Tests for language identification: held-out accuracy, mixed-language text and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from payloom.errors import JobError
from payloom.llm import language, queries
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_df, generate_text
from tests.support import assert_same_rows, rows_of, sample_data, tuples_of

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Syllables used to generate words in each synthetic language.
SYLLABLES = {
    "aa": "ka lo mi tur sen pa ri on de va",
    "bb": "zhu wex qui öl bry gha de",
    "cc": "да не то ми ру ска",
}


def generate_language_text(lang, num_words, seed=99):
    return generate_text(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (seed, generate_language_text(lang, 500, seed), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    invalid_rows = [
        (1, None, "dd"),
        (2, "123", "ee"),
        (3, "unlabelled", None),
        (4, "unknown", "und"),
    ]
    return language.train_language_model(
        make_df(spark, training_rows + invalid_rows, LABELLED_SCHEMA)
    )


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    table = pq.read_table(f"{sample_data('sf0.01')}/documents.parquet")
    true_labels = dict(tuples_of(table, "doc_id", "lang"))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    corrupted_labels = pa.array(
        [
            "xx" if row["doc_id"] in held_out_ids else row["lang"]
            for row in rows_of(table)
        ]
    )
    pq.write_table(
        table.drop_columns("lang").append_column("lang", corrupted_labels),
        tmp_path / "documents.parquet",
    )

    rows = rows_of(queries.predicted_languages(spark, str(tmp_path)))
    assert {row["doc_id"] for row in rows if row["held_out"]} == held_out_ids and len(
        rows
    ) == len(true_labels)
    assert all(0 <= row["score"] <= 1 and row["lang_pred"] != "xx" for row in rows)
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.97
    )


@pytest.mark.parametrize(
    "words", [{"aa": 300}, {"aa": 300, "bb": 100}, {"aa": 30, "bb": 120, "cc": 400}]
)
def test_estimates_language_proportions_in_mixed_text(model, words):
    segments = {
        lang: generate_language_text(lang, count) for lang, count in words.items()
    }
    text = " ".join(segments.values())
    prediction = model.predict(text)
    assert prediction.lang_pred == max(words, key=words.get)
    assert prediction.proportions == pytest.approx(
        {lang: len(segments[lang]) / len(text) for lang in segments}, abs=0.03
    )


def test_penalty_controls_secondary_language_detection(model):
    text = f"{generate_language_text('aa', 300)} öl"
    assert set(model.predict(text).proportions) == {"aa"}
    assert set(model.predict(text, penalty=0.01).proportions) == {"aa", "bb"}


def test_chunking_long_text_does_not_change_prediction(model, monkeypatch):
    text = f"{generate_language_text('aa', 400)} {generate_language_text('cc', 900)}"
    unchunked_prediction = model.predict(text)
    monkeypatch.setattr(language, "_CHARACTERS_PER_STEP", 101)
    assert (
        model.predict(text) == unchunked_prediction
        and unchunked_prediction.lang_pred == "cc"
    )


def test_handles_edge_cases(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    documents = [*EDGE_CASE_DOCUMENTS, (8, "12 !? 🎁"), (9, "αυτό δεν το ξέρει κανείς")]
    rows = rows_of(language.identify_languages(make_df(spark, documents), model))
    assert [row["doc_id"] for row in rows] == [doc_id for doc_id, _ in documents]
    for row, (_, text) in zip(rows, documents):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            row["lang_pred"] in (model.languages if has_letter else ["und"])
            and 0 <= row["score"] <= has_letter
        )
    assert rows[-1]["score"] < 0.5
    assert tuples_of(language.identify_languages(make_df(spark, []), model)) == []


def test_filter_keeps_only_target_languages(spark, model):
    mixed_text = " ".join(generate_language_text(lang, 50) for lang in SYLLABLES)
    valid_rows = [
        (1, generate_language_text("aa", 20)),
        (1, generate_language_text("aa", 20)),
        (None, generate_language_text("cc", 20)),
        (3, mixed_text),
    ]
    documents_df = make_df(
        spark, [*valid_rows, (4, None), (5, "404"), (6, "αυτό δεν το ξέρει κανείς")]
    )
    filtered_df = language.filter_by_language(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert_same_rows(tuples_of(filtered_df, "doc_id", "text"), valid_rows)
    assert tuples_of(
        language.filter_by_language(documents_df, model, ["aa"]), "doc_id"
    ) == [(1,), (1,)]


def test_handles_ties_empty_training_data_and_too_many_labels(spark):
    tied_df = make_df(
        spark, [(1, "same text", "zz"), (2, "same text", "yy")], LABELLED_SCHEMA
    )
    assert language.train_language_model(tied_df).predict("same")[:2] == (
        "yy",
        pytest.approx(0.5),
    )
    with pytest.raises(JobError, match="more than 1"):
        language.train_language_model(tied_df, max_languages=1)

    empty_model = language.train_language_model(make_df(spark, [], LABELLED_SCHEMA))
    assert empty_model.predict("text") == ("und", 0.0, {})
    assert tuples_of(
        language.filter_by_language(
            make_df(spark, [(1, "text"), (2, "1")]), empty_model
        ),
        "doc_id",
    ) == [(1,)]
