"""Document fingerprinting with closed syncmers (Edgar, PeerJ 2021).

A text is treated as a sequence of symbols. A k-mer (``k`` consecutive symbols) is a *closed syncmer* if its
lowest-hashing s-mer is at its start or end. Selection is independent of the surrounding text, so a passage has
the same anchors wherever it appears. About 2 in ``k - s + 1`` positions are anchors, and every passage of
``2k - s - 1`` symbols contains at least one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.arrays import let
from payloom.llm.columns import row_key, text_or_empty
from payloom.llm.ordering import with_next_values
from payloom.operators.projection import with_columns_evaluated_once

# Patterns that match one symbol. The word pattern treats each character as a word in scripts written without spaces.
WORD_PATTERN = r"[^\s぀-鿿]+|\S"
CHARACTER_PATTERN = r"\S"


@dataclass(frozen=True)
class SyncmerScheme:
    """Anchor selection parameters. Fingerprints are comparable only if they use the same scheme."""

    k: int = 8
    s: int = 2
    symbol: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("Closed syncmers need 0 < s < k.")

    def anchors(self, text: Column) -> Column:
        """Return the syncmers of a non-null ``text`` in order, each with its ``position`` (in symbols) and ``hash``.

        If several s-mers tie for the minimum, one at either end is sufficient. A text too short to contain a
        syncmer gets a single anchor covering all its symbols, and a text with no symbols gets no anchors.
        """
        last_offset = self.k - self.s

        def make_anchor(position: Column, hash_value: Column) -> Column:
            return F.struct(position.alias("position"), hash_value.alias("hash"))

        def hash_ngram(symbols: Column, start: Column, length: int) -> Column:
            return F.xxhash64(
                *(F.get(symbols, start + offset) for offset in range(length))
            )

        def find_syncmer_starts(smer_hashes: Column) -> Column:
            def is_closed_syncmer(start: Column) -> Column:
                edge_min = F.least(
                    F.get(smer_hashes, start), F.get(smer_hashes, start + last_offset)
                )
                return edge_min == F.array_min(
                    F.slice(smer_hashes, start + 1, last_offset + 1)
                )

            return F.filter(
                F.sequence(F.lit(0), F.size(smer_hashes) - last_offset - 1),
                is_closed_syncmer,
            )

        def extract_anchors(symbols: Column) -> Column:
            length = F.size(symbols)
            smer_hashes = F.transform(
                F.sequence(F.lit(0), length - self.s),
                lambda start: hash_ngram(symbols, start, self.s),
            )
            syncmers = F.transform(
                let(smer_hashes, find_syncmer_starts),
                lambda start: make_anchor(start, hash_ngram(symbols, start, self.k)),
            )
            fallback = F.array_repeat(
                make_anchor(F.lit(0), F.xxhash64(symbols)), F.least(length, F.lit(1))
            )
            syncmers_or_null = F.when(length >= self.k, syncmers)
            return let(
                syncmers_or_null,
                lambda anchors: F.when(F.size(anchors) > 0, anchors).otherwise(
                    fallback
                ),
            )

        return let(F.regexp_extract_all(text, F.lit(self.symbol), 0), extract_anchors)


# For comparing potentially short texts: any 4 consecutive shared words contain an anchor, versus 13 for the default.
# Unsuitable for locating passages, because word trigrams are too common.
SHORT_ANCHOR_SCHEME = SyncmerScheme(k=3, s=1)


def compute_fingerprint(anchors: Column) -> Column:
    """Return the upper 32 bits of each anchor hash, deduplicated and in text order."""
    return F.array_distinct(
        F.transform(anchors, lambda anchor: F.shiftrightunsigned(anchor["hash"], 32))
    )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as eight hexadecimal digits per anchor."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 8, "0")), ""
        )
    )


def jaccard_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1.0 if both are empty."""
    total_size = F.size(fingerprint) + F.size(other)
    intersection_size = F.size(F.array_intersect(fingerprint, other))
    return F.when(total_size == 0, 1.0).otherwise(
        let(intersection_size, lambda count: count / (total_size - count))
    )


def fingerprint_documents(
    documents: DataFrame, scheme: SyncmerScheme = SyncmerScheme()
) -> DataFrame:
    """Return each row's ``doc_id``, the ``anchors`` of its full text, and their ``fingerprint``.

    Null texts are treated as empty and produce empty arrays. Duplicate rows and rows with null ids are
    preserved, and empty input returns no rows. No shuffle is required.
    """
    anchors_df = with_columns_evaluated_once(
        documents.select("doc_id", "text"), anchors=scheme.anchors(text_or_empty())
    )
    return anchors_df.select(
        "doc_id", "anchors", compute_fingerprint(F.col("anchors")).alias("fingerprint")
    )


def locate_passages(
    documents: DataFrame,
    passages: DataFrame,
    scheme: SyncmerScheme = SyncmerScheme(),
    min_anchors: int = 2,
) -> DataFrame:
    """Find full or partial matches of ``passages`` (``passage_id``, ``text``) in documents by aligning shared anchors.

    Returns ``doc_id``, ``passage_id``, ``start`` and ``last_start`` (symbol offsets of the first and last shared
    anchors in the document), ``passage_start`` and ``n_anchors``. A passage that occurs twice produces two rows.
    Duplicate input rows are counted once, and null or empty texts never match.
    """

    def explode_anchors(texts: DataFrame, id_column: str) -> DataFrame:
        return texts.select(
            row_key(id_column), F.inline(scheme.anchors(text_or_empty()))
        )

    passage_anchors_df = (
        explode_anchors(passages, "passage_id")
        .toDF("passage", "passage_position", "hash")
        .distinct()
    )
    shared_df = (
        explode_anchors(documents, "doc_id")
        .toDF("document", "position", "hash")
        .join(passage_anchors_df, "hash")
        .distinct()
    )
    aligned_df = shared_df.groupBy(
        "document", "passage", F.col("position") - F.col("passage_position")
    ).agg(
        F.min("position").alias("start"),
        F.max("position").alias("last_start"),
        F.min("passage_position").alias("passage_start"),
        F.count("*").alias("n_anchors"),
    )
    id_columns = [
        F.col("document.id").alias("doc_id"),
        F.col("passage.id").alias("passage_id"),
    ]
    matches_df = aligned_df.filter(F.col("n_anchors") >= min_anchors)
    return matches_df.select(
        *id_columns, "start", "last_start", "passage_start", "n_anchors"
    )


def compare_with_next(
    documents: DataFrame, scheme: SyncmerScheme = SyncmerScheme()
) -> DataFrame:
    """Compare each document with the next by ``doc_id``, wrapping around at the end, to detect successive versions.

    Returns ``doc_id``, ``text``, ``fingerprint``, ``next_text`` and the Jaccard similarity as ``near_next``. Null texts
    are treated as empty. Null ids sort first, ties on id are broken by text hash, and duplicate rows
    are adjacent. Empty input returns no rows.
    """
    texts = documents.select(row_key().alias("key"), text_or_empty().alias("text"))
    paired_df = with_next_values(
        texts,
        text=F.col("text"),
        fingerprint=compute_fingerprint(scheme.anchors(F.col("text"))),
    )
    similarity = jaccard_similarity(
        F.col("fingerprint"), F.col("next_fingerprint")
    ).alias("near_next")
    return paired_df.select(
        F.col("key.id").alias("doc_id"), "text", "fingerprint", "next_text", similarity
    )


def compare_with_edits(
    edits: DataFrame, scheme: SyncmerScheme = SyncmerScheme()
) -> DataFrame:
    """Compare each document's original ``fingerprint`` with the fingerprint of its ``edited_text``.

    Adds ``edited_fingerprint`` and the Jaccard similarity as ``near_edited``. Null texts are treated as empty.
    """
    anchors = scheme.anchors(F.coalesce("edited_text", F.lit("")))
    fingerprints_df = with_columns_evaluated_once(
        edits, edited_fingerprint=compute_fingerprint(anchors)
    )
    return fingerprints_df.withColumn(
        "near_edited",
        jaccard_similarity(F.col("fingerprint"), F.col("edited_fingerprint")),
    )
