"""Tests that word-by-word encoding yields the same token IDs as the reference libraries do for whole texts."""

import json
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from payloom.errors import JobError
from payloom.llm import tokenizing
from payloom.llm.tasks import split_batches_by_size
from payloom.llm.tokenizing import Vocabulary
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    reference_token_ids,
    generate_text,
    tokenizer,
)

# Characters and substrings that the tokenizers special-case near a word boundary.
TEXT_FRAGMENTS = [
    *" \n\t\r.,'<|a7ZΣİéÉß×ǅʰͺЙ漢🎁\0\x1c\x85\xa0́   　",
    "  ",
    "'s",
    "<|endoftext|>",
    "word",
]


def encode(vocabulary, texts, end_id=None):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()), end_id)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    vocabulary = Vocabulary.load(name)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
            | st.text(),
            max_size=8,
        )
    )
    def assert_matches_reference(texts):
        assert encode(vocabulary, texts) == reference_token_ids(name, texts)

    assert_matches_reference()
    edge_case_texts = [text for _, text in EDGE_CASE_DOCUMENTS]
    assert encode(vocabulary, edge_case_texts, end_id=9) == [
        [*ids, 9] for ids in reference_token_ids(name, edge_case_texts)
    ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    vocabulary = Vocabulary.load("byte_bpe_50k.json")
    for texts in ([generate_text(seed, 40)] for seed in range(10)):
        assert encode(vocabulary, texts) == reference_token_ids(
            "byte_bpe_50k.json", texts
        )


def test_falls_back_to_whole_text_encoding_for_multi_word_tokens(tmp_path):
    custom_tokenizer = Tokenizer.from_str(tokenizer("byte_bpe_50k.json").to_str())
    custom_tokenizer.add_tokens(["two words"])
    expected = custom_tokenizer.encode("just two words here").ids
    custom_tokenizer.enable_truncation(2)
    custom_tokenizer.save(str(tmp_path / "changed.json"))
    assert encode(
        Vocabulary.load("changed.json", str(tmp_path)), ["just two words here"]
    ) == [expected]


def test_trailing_spaces_are_not_split(tmp_path):
    double_space_config = json.loads(tokenizer("byte_bpe_50k.json").to_str())
    double_space_config["model"]["vocab"]["ĠĠ"] = 60_000
    double_space_config["model"]["merges"].append(["Ġ", "Ġ"])
    (tmp_path / "changed.json").write_text(json.dumps(double_space_config))
    encoded = encode(
        Vocabulary.load("changed.json", str(tmp_path)),
        ["a  ", "b  <|endoftext|>", "c  d"],
    )
    assert [60_000 in ids for ids in encoded] == [True, True, False]


def test_sentencepiece_models():
    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS]
    processor = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    assert encode(Vocabulary.load("piece_bpe_32k.model"), texts) == processor.encode(
        texts
    )


def test_missing_tokenizer_raises_job_error():
    with pytest.raises(JobError, match="no .json or .model tokenizer"):
        Vocabulary.load("absent.json")


def test_splits_batches_by_byte_size_without_dropping_rows():
    texts = ["aaaa", None, "bb", "c" * 50, "", "d"]
    batch = pa.record_batch({"text": texts})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batches_by_size([batch, batch.slice(0, 0)], "text", limit=5)
    ]
    assert chunks == [["aaaa", None, "bb"], ["c" * 50], ["", "d"]]
