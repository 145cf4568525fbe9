"""Detect and redact secrets, including multi-part credentials that are only recognisable in combination.

A credential has up to three parts: an identifier, a secret and an endpoint. *Strong* patterns are reported
wherever they match. *Weak* patterns, such as a username, a URL or a random-looking token, are common in clean
text. They are reported only when a secret and another part occur close together in the same scope, which is
a paragraph or a config file section.
"""

from codecs import BOM_UTF32_BE
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payloom.functions.arrays import let
from payloom.llm.columns import row_key
from payloom.operators.projection import with_columns_evaluated_once
from payloom.workspace import materialize, release


class SpanPattern(NamedTuple):
    """A span detection rule. Takes leftmost matches, dropping those whose ``group`` is shorter than ``min_length``."""

    kind: str
    role: str
    regex: str
    group: int = 0
    min_length: int = 0


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""[^\s"',;]+"""
_KEY_CHAR_PATTERN = "[A-Za-z0-9+/]"

STRONG_PATTERNS = (
    SpanPattern(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    SpanPattern("access", "identifier", "AKIA[A-Z0-9]{16,}"),
    SpanPattern("hex", "secret", "[0-9a-f]{24,}"),
)
WEAK_PATTERNS = (
    SpanPattern(
        "passcode",
        "secret",
        rf"(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret(?:_?access)?(?:_?key)?){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    SpanPattern(
        "random",
        "secret",
        rf"(?<!{_KEY_CHAR_PATTERN})(?={_KEY_CHAR_PATTERN}{{32}})"
        rf"(?={_KEY_CHAR_PATTERN}*?[a-z])(?={_KEY_CHAR_PATTERN}*?[A-Z])(?={_KEY_CHAR_PATTERN}*?[0-9]){_KEY_CHAR_PATTERN}+=*",
    ),
    SpanPattern("userinfo", "secret", r"//[^\s/:@]*:[^\s/@]+@"),
    SpanPattern(
        "account",
        "identifier",
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|uid|(?:user|client|account|app|key)_?id){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    SpanPattern(
        "endpoint",
        "endpoint",
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}"
        rf"|(?<![a-z0-9+])[a-z][a-z0-9+]*://{_VALUE_PATTERN}"
        r"|(?<![a-z0-9.-])[a-z0-9-]+\.[a-z0-9.-]+:[0-9]{2,5}(?![0-9])",
    ),
)
_SCOPE_BREAK = SpanPattern(
    "break", "break", r"\n[\t\x20\r]*(?=\n|\[[^\[\]\n]+\]\r?\n|---)"
)
_PATTERNS = (*STRONG_PATTERNS, *WEAK_PATTERNS, _SCOPE_BREAK)
_SPAN_ARRAY_TYPE = "array<struct<kind: string, start: long, end: long>>"


def find_secrets(documents: DataFrame, max_distance: int = 200) -> DataFrame:
    """Return each row's ``doc_id`` and detected ``spans``, an array of (``kind``, ``start``, ``end``) structs.

    Offsets are zero-based code point positions with exclusive ends. Spans are sorted by start, then by pattern
    order. Credential parts are paired if they are at most ``max_distance`` code points apart. Texts are scanned
    in full regardless of length; null and empty texts yield an empty array. There is one output row per input
    row, including duplicates and rows with a null id, so empty input returns no rows.
    """
    rows = documents.select("doc_id", row_key().alias("key")).join(
        _find_spans_by_key(documents, max_distance), "key", "left"
    )
    return rows.select(
        "doc_id", F.coalesce("spans", F.array().cast(_SPAN_ARRAY_TYPE)).alias("spans")
    )


def redact_secrets(
    documents: DataFrame,
    placeholder: str = "[REDACTED]",
    max_distance: int = 200,
    length_column: str | None = None,
) -> DataFrame:
    """Return all rows, replacing each contiguous range covered by :func:`find_secrets` spans with ``placeholder``.

    Rows without spans, including those with null text, are unchanged. In redacted rows, ``length_column`` is
    updated to the new length in code points, if that column exists.
    """
    keyed = documents.select(F.struct("*").alias("document"), row_key().alias("key"))
    rows = keyed.join(_find_spans_by_key(documents, max_distance), "key", "left")
    text = F.col("document.text")
    redacted = F.when(F.isnull("kept"), text).otherwise(
        _join_parts(text, F.col("kept"), placeholder)
    )
    document = F.col("document").withField("text", F.col("redacted"))
    if length_column in documents.columns:
        length = F.when(F.isnull("kept"), F.col("document")[length_column]).otherwise(
            F.length("redacted")
        )
        document = document.withField(length_column, length)
    return (
        with_columns_evaluated_once(rows, redacted=redacted)
        .select(document.alias("document"))
        .select("document.*")
    )


def _find_spans_by_key(documents: DataFrame, max_distance: int) -> DataFrame:
    """Return the reported ``spans`` and the text ranges around them (``kept``) for each row key that has spans."""
    candidates = materialize(_find_candidates(documents), "candidates")
    is_strong = F.col("pattern") < len(STRONG_PATTERNS)
    reported = candidates.filter(is_strong).unionByName(
        _filter_paired_candidates(
            candidates.filter(~is_strong), candidates, max_distance
        )
    )

    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "pattern")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reported = reported.withColumn("covered", F.max("end").over(preceding_window))
    starts_new_range = F.isnull("covered") | (F.col("covered") < F.col("start"))
    preceding_part = F.struct(
        F.coalesce("covered", F.lit(0)).alias("start"), F.col("start").alias("end")
    )
    trailing_part = F.struct(F.max("end").alias("start"), F.max("n_chars").alias("end"))
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "pattern", "end")))
    kinds = F.lit([pattern.kind for pattern in _PATTERNS])

    def label_span(span: Column) -> Column:
        return F.struct(
            F.get(kinds, span.pattern).alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    spans_by_key = reported.groupBy("key").agg(
        F.transform(sorted_spans, label_span).alias("spans"),
        F.array_append(
            F.sort_array(F.collect_list(F.when(starts_new_range, preceding_part))),
            trailing_part,
        ).alias("kept"),
    )
    spans = materialize(spans_by_key, "spans")
    release(candidates)
    return spans


def _find_candidates(documents: DataFrame) -> DataFrame:
    """Find all pattern matches, with offsets and scope, in texts that match a strong or secret pattern."""
    prefilter_patterns = [
        pattern
        for pattern in _PATTERNS
        if pattern in STRONG_PATTERNS or pattern.role == "secret"
    ]
    candidate_docs = documents.filter(
        F.col("text").rlike(
            "|".join(f"(?:{pattern.regex})" for pattern in prefilter_patterns)
        )
    )
    matches = F.concat(
        *(
            _matches(pattern_index, pattern)
            for pattern_index, pattern in enumerate(_PATTERNS)
        )
    )
    n_chars = F.length("text").cast("long")
    scanned = candidate_docs.select(
        row_key().alias("key"), n_chars.alias("n_chars"), matches.alias("matches")
    )
    exploded = scanned.dropDuplicates(["key"]).select(
        "key", "n_chars", F.inline("matches")
    )

    # A match's end offset is the running total of the gap and match lengths for its pattern.
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("key", "pattern").orderBy("serial")
    )
    role = F.get(F.lit([pattern.role for pattern in _PATTERNS]), "pattern")
    with_offsets = exploded.withColumns(
        {"end": end, "start": end - F.col("length"), "role": role}
    ).filter("accepted")
    is_break = F.col("role") == _SCOPE_BREAK.role
    with_scope = with_offsets.withColumn(
        "scope", F.count_if(is_break).over(Window.partitionBy("key").orderBy("start"))
    )
    return with_scope.filter(~is_break).select(
        "key", "n_chars", "scope", "pattern", "role", "start", "end"
    )


def _matches(pattern_index: int, pattern: SpanPattern) -> Column:
    """Return the length of each match of ``pattern`` in ``text``, along with the length of the preceding gap."""

    def build_match_struct(pair: Column, match_index: Column) -> Column:
        meets_min_length = F.lit(True)
        if pattern.min_length:
            meets_min_length = (
                F.length(F.regexp_extract(pair["match"], pattern.regex, pattern.group))
                >= pattern.min_length
            )
        return F.struct(
            F.lit(pattern_index).alias("pattern"),
            match_index.alias("serial"),
            F.length(pair["gap"]).alias("gap"),
            F.length(pair["match"]).alias("length"),
            meets_min_length.alias("accepted"),
        )

    gaps = F.split("text", pattern.regex)
    matches = F.regexp_extract_all("text", F.lit(pattern.regex), 0)
    pairs = F.zip_with(
        gaps,
        matches,
        lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")),
    )
    return F.transform(
        F.filter(pairs, lambda pair: pair["match"].isNotNull()), build_match_struct
    )


def _filter_paired_candidates(
    weak_candidates: DataFrame, candidates: DataFrame, max_distance: int
) -> DataFrame:
    """Keep the ``weak_candidates`` that have a complementary candidate within ``max_distance`` in the same scope.

    The interval join is bucketed by text offset, so each candidate is compared only with nearby ones, no matter
    how many candidates the text has.
    """

    def to_bucket(offset: Column) -> Column:
        return F.floor(offset / max(max_distance, 64))

    start, end = F.col("start"), F.col("end")
    bucketed = weak_candidates.withColumn(
        "stretch", F.explode(F.sequence(to_bucket(start), to_bucket(end)))
    )
    partners = candidates.select(
        "key",
        "scope",
        F.explode(
            F.sequence(to_bucket(start - max_distance), to_bucket(end + max_distance))
        ).alias("stretch"),
        F.struct("pattern", "role", "start", "end").alias("partner"),
    )
    partner = F.col("partner")
    is_complementary = (F.col("role") == "secret") != (partner.role == "secret")
    distance = F.greatest(partner.start - end, start - partner.end)
    # A random-looking token embedded in a URL or an id does not count as a separate credential part.
    random_index = [pattern.kind for pattern in _PATTERNS].index("random")
    is_embedded = (distance < 0) & (
        (F.col("pattern") == random_index) | (partner.pattern == random_index)
    )
    paired = bucketed.join(partners, ["key", "scope", "stretch"]).filter(
        is_complementary & (distance <= max_distance) & ~is_embedded
    )
    return paired.select(*weak_candidates.columns).distinct()


def _join_parts(text: Column, parts: Column, separator: str) -> Column:
    """Concatenate the ``parts`` (``start``, ``end``) of ``text``. UTF-32 allows slicing without a scan from the start."""

    def extract_part(utf32_text: Column, part: Column) -> Column:
        part_bytes = F.substring(
            utf32_text,
            (4 * part.start + 1).cast("int"),
            (4 * (part.end - part.start)).cast("int"),
        )
        return F.decode(F.concat(F.lit(BOM_UTF32_BE), part_bytes), "UTF-32")

    substrings = let(
        F.encode(text, "UTF-32"),
        lambda utf32_text: F.transform(
            parts, lambda part: extract_part(utf32_text, part)
        ),
    )
    return F.array_join(substrings, separator)
