"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re

from payloom.llm import credentials, queries
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    sample_documents,
)
from tests.support import assert_same_rows, rows_of, sample_data, tuples_of

ACCESS_ID = "AKIA" + "MADEUP00" * 2
RANDOM_WORD = "Zq7x" * 10
HEX = "0a1b2c" * 4
STRONG_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def strong_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(STRONG_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def detect_spans(spark, texts):
    rows = sorted(
        rows_of(credentials.find_secrets(make_df(spark, enumerate(texts)))),
        key=lambda row: row["doc_id"],
    )
    return [[tuple(span.values()) for span in row["spans"]] for row in rows]


def test_sample_spans_match_reference(spark, natively):
    expected = []
    for doc_id, text in sample_documents():
        spans = strong_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in STRONG_PATTERNS
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(row[1] for row in expected)
    assert_same_rows(
        tuples_of(natively(queries.secret_spans(spark, sample_data("sf0.01")))),
        expected,
    )


def test_strong_spans_in_random_texts_match_reference(spark):
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "AKIA",
        ACCESS_ID,
        ACCESS_ID[:-1],
        HEX,
        HEX[1:],
        "abcde",
        *"=:\"' \nf7é🎁",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, "token="], k=rng.randint(0, 14)))
        for _ in range(1500)
    ]
    texts += [
        "token=token: abcdef",
        f"{generate_text(0, 50_000)} 🎁 secret: {HEX}",
        f"é {HEX} " * 5000,
    ]
    kinds = {kind for kind, *_ in STRONG_PATTERNS}
    actual = [
        [span for span in spans if span[0] in kinds]
        for spans in detect_spans(spark, texts)
    ]
    assert actual == list(map(strong_spans, texts))


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        f"see {RANDOM_WORD}": [],
        "user=ann at https://db.test/login": [],
        f"{RANDOM_WORD} pwd=abc": [],
        f"https://files.test/{RANDOM_WORD}": [],
        f"{ACCESS_ID} {RANDOM_WORD}": ["access", "random"],
        f"{RANDOM_WORD}{' ' * 200}{ACCESS_ID}": ["random", "access"],
        f"{RANDOM_WORD}{' ' * 201}{ACCESS_ID}": ["access"],
        f"{ACCESS_ID}\n \n{RANDOM_WORD}": ["access"],
        "[first]\nuser = ann\n[second]\npwd = abc": [],
        "host: db.test\nuser: ann\npwd: a!c": ["endpoint", "account", "passcode"],
        "db.test:5432 token=abcdef": ["endpoint", "assign"],
        "postgres://ann:abc@db.test/shop": ["endpoint", "userinfo"],
    }
    assert [
        [span[0] for span in spans] for spans in detect_spans(spark, cases)
    ] == list(cases.values())


def test_redaction_replaces_only_secret_spans(spark):
    redactions = {
        f'﻿🎁 token = "{HEX}" é {ACCESS_ID}': '﻿🎁 #" é #',
        f"{HEX}{ACCESS_ID} user=ann pwd=abc.": "# # #",
        f"é {HEX}" * 5000: "é #" * 5000,
    }
    clean_rows = [(doc_id, text, None) for doc_id, text in EDGE_CASE_DOCUMENTS]
    secret_rows = [
        (doc_id, text, len(text)) for text in redactions for doc_id in (5, 5, None)
    ]
    documents_df = make_df(
        spark, clean_rows + secret_rows, "doc_id long, text string, n_chars long"
    )
    redacted_df = credentials.redact_secrets(documents_df, "#", length_column="n_chars")
    assert redacted_df.dtypes == documents_df.dtypes
    expected = clean_rows + [
        (doc_id, redactions[text], len(redactions[text]))
        for doc_id, text, _ in secret_rows
    ]
    assert_same_rows(tuples_of(redacted_df, "doc_id", "text", "n_chars"), expected)


def test_detects_spans_per_row_for_edge_cases(spark):
    documents = [*EDGE_CASE_DOCUMENTS, (5, HEX), (5, HEX), (None, HEX)]
    actual = [
        (row["doc_id"], len(row["spans"]))
        for row in rows_of(credentials.find_secrets(make_df(spark, documents)))
    ]
    assert_same_rows(actual, [(doc_id, int(text == HEX)) for doc_id, text in documents])
    assert tuples_of(credentials.find_secrets(make_df(spark, []))) == []
