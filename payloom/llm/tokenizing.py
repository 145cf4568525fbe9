"""Tokenization inside Spark tasks with a ``tokenizers`` (.json) or ``sentencepiece`` (.model) vocabulary.

Token ids always come from the vocabulary's own library. Most words in a corpus are repeats, so when a
tokenizer is known to encode words independently, each distinct word is encoded once and cached.
"""

import hashlib
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from payloom.errors import JobError
from payloom.llm.tasks import lengths_to_offsets, pack_binary_array, unpack_binary_array

TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_CALL = 512
# The Latin, Greek and Cyrillic letters lie below this code point.
_PLAIN_LETTERS_END = 0x500

# Normalizer and pre-tokenizer settings for which splitting at _find_word_boundaries leaves token ids unchanged.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_SETTINGS = (
    (None, _BYTE_LEVEL | {"use_regex": True}),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                _WHITESPACE_NORMALIZER,
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_PRE_TOKENIZER, _BYTE_LEVEL | {"use_regex": False}],
        },
    ),
)

# UTF-8 leading bytes that cannot start Unicode whitespace or a special token.
_IS_WORD_START = np.ones(256, bool)
_IS_WORD_START[[*range(0x21), ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]] = False
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_IS_ACCENTED_TRAIL_BYTE = np.array(
    [bytes([0xC3, byte]).decode(errors="replace").isalpha() for byte in range(256)]
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with the tasks so executors do not need a local copy."""

    library: str
    content: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load the tokenizer file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in libraries or not path.is_file():
            raise JobError(f"There is no .json or .model tokenizer at {path}.")
        return cls(libraries[path.suffix], path.read_bytes())

    @property
    def version_digest(self) -> str:
        """A digest of everything that determines the token ids: the file contents and the library version."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for ``texts`` and each text's offset in it. Nulls are treated as empty.

        There is no truncation or padding. The only token added is ``end_id``, if given, after each text.
        """
        ids, offsets = _load_encoder(self).encode(texts.fill_null(""))
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class _CachingEncoder:
    """A loaded tokenizer with a bounded cache of encoded words."""

    def __init__(
        self, encode_fn: Callable[[list[str]], list[list[int]]], wordwise: bool
    ):
        self._call, self._wordwise = encode_fn, wordwise
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = unpack_binary_array(texts)
        is_boundary = (
            _find_word_boundaries(content)
            if self._wordwise
            else np.zeros(len(content) + 1, bool)
        )
        # Never split before a text's last byte, because the lookahead byte belongs to the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack_binary_array(content, word_offsets).dictionary_encode()
        encoded = pa.array(
            self._ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        ids, id_offsets = unpack_binary_array(
            encoded.take(words.indices), TOKEN_ID_DTYPE
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._remembered.get, words))
        miss_indices = [index for index, ids in enumerate(encoded) if ids is None]
        # Evict the newest entries first (LIFO), since frequent words tend to be cached early.
        for _ in range(
            min(
                len(self._remembered),
                len(self._remembered) + len(miss_indices) - _REMEMBERED_WORDS,
            )
        ):
            self._remembered.popitem()
        for start in range(0, len(miss_indices), _WORDS_PER_CALL):
            batch_indices = miss_indices[start : start + _WORDS_PER_CALL]
            batch_words = [words[index] for index in batch_indices]
            batch_ids = self._call(
                [word.decode(errors="replace") for word in batch_words]
            )
            packed = pack_binary_array(
                np.fromiter(chain.from_iterable(batch_ids), TOKEN_ID_DTYPE),
                lengths_to_offsets(list(map(len, batch_ids))),
            )
            for index, word, ids in zip(
                batch_indices,
                batch_words,
                packed.to_numpy(zero_copy_only=False).tolist(),
            ):
                encoded[index] = ids
                if len(word) <= _MAX_CACHED_WORD_LENGTH:
                    self._remembered[word] = ids
        return encoded


@lru_cache(maxsize=1)
def _load_encoder(vocabulary: Vocabulary) -> _CachingEncoder:
    if vocabulary.library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=vocabulary.content)
        return _CachingEncoder(
            lambda texts: processor.encode(texts, num_threads=1), wordwise=False
        )

    # Disable tokenizer threading because each Spark task has only one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    wordwise = _supports_wordwise_encoding(json.loads(vocabulary.content))
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if not wordwise:
        return _CachingEncoder(encode_texts, wordwise)
    char_table = _build_char_translation_table(tokenizer)
    tokenize = tokenizer.model.tokenize
    letters = "".join(map(chr, char_table)).replace(" ", "")
    is_plain = re.compile(f" ?[{letters}]+").fullmatch

    def encode_words(words: list[str]) -> list[list[int]]:
        """Encode each word, with a fast path for words made of plain letters.

        The pre-tokenizer never splits these, so they go directly to the model at a third of the cost.
        """
        return [
            (
                [token.id for token in tokenize(word.translate(char_table))]
                if is_plain(word)
                else encode_texts([word])[0]
            )
            for word in words
        ]

    return _CachingEncoder(encode_words, wordwise)


def _build_char_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space and each plain letter to its form after normalization and pre-tokenization."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    mid_word_pieces = {
        codepoint: pre_tokenize(f"a{chr(codepoint)}a")
        for codepoint in range(_PLAIN_LETTERS_END)
        if chr(codepoint).isalpha()
    }
    letters = {
        codepoint: pieces[0][1:-1]
        for codepoint, pieces in mid_word_pieces.items()
        if len(pieces) == 1
    }
    return letters | {ord(" "): pre_tokenize(" a")[0][:-1]}


def _supports_wordwise_encoding(settings: dict) -> bool:
    def is_split_safe(token: dict) -> bool:
        matches_literally = not (
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or token["normalized"]
        )
        return (
            matches_literally
            and token["content"].startswith("<")
            and set(token["content"]).isdisjoint(" \n.,")
        )

    is_known_config = (
        settings["normalizer"],
        settings["pre_tokenizer"],
    ) in _WORDWISE_SETTINGS
    return (
        is_known_config
        and not settings["model"].get("dropout")
        and all(map(is_split_safe, settings["added_tokens"]))
    )


def _find_word_boundaries(content: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte offsets at which a text can safely be split.

    Boundaries fall at a space before a word, at a period or comma after a Latin letter or digit, and around a
    newline that follows a visible ASCII character.
    """
    padded = np.append(content, np.zeros(2, np.uint8))
    is_boundary = np.zeros(len(content) + 1, bool)
    spaces = np.flatnonzero(content == ord(" "))
    is_boundary[spaces] = _IS_WORD_START[padded[spaces + 1]]

    punctuation = np.flatnonzero((content == ord(".")) | (content == ord(",")))
    after_accent = (padded[punctuation - 2] == 0xC3) & _IS_ACCENTED_TRAIL_BYTE[
        padded[punctuation - 1]
    ]
    is_boundary[punctuation] = _IS_ALPHANUMERIC[padded[punctuation - 1]] | after_accent

    newlines = np.flatnonzero(content == ord("\n"))
    newlines = newlines[(padded[newlines - 1] > 0x20) & (padded[newlines - 1] < 0x7F)]
    is_boundary[newlines] = True
    is_boundary[newlines + 1] |= _IS_WORD_START[padded[newlines + 1]]
    return is_boundary
