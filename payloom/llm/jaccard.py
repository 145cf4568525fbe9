"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Two documents are *linked* when the Jaccard similarity of their shingle sets is at least ``threshold``.
Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words forms
a single shingle. A null text, or one without words, has no shingles and is never linked. Texts are compared in
full regardless of length, and shingles are identified by 64-bit hashes.

Identical texts are deduplicated first, then shingles unique to one text are pruned (``shingles``). The
remaining shingles are searched using a token-group matrix (``token_groups``).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.llm.columns import sha256_digest, text_or_empty
from payloom.llm.shingles import find_shared_shingles
from payloom.llm.token_groups import (
    build_groups,
    find_candidate_group_pairs,
    pair_neighbouring_groups,
    open_groups,
)
from payloom.operators.components import connected_components
from payloom.operators.salting import salted_lookup, with_group_totals
from payloom.workspace import (
    materialize,
    materialize_with_metrics,
    release,
    shuffles_freed_early,
)


def find_similarity_components(
    documents: DataFrame, width: int = 5, threshold: float = 0.8, group_size: int = 128
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Each row is a separate document, even if its id is null or duplicated. A component's id is null only if all its
    ids are null. Empty input returns no rows. ``group_size`` affects performance only.
    """
    components = _find_text_components(
        documents, width, _to_fraction(threshold), group_size
    )
    digests = materialize(documents.select("doc_id", _text_digest()), "digests")
    labelled = salted_lookup(digests, components, ["digest"], spread_by=["doc_id"])
    component_id = F.when(F.col("size") > 0, F.col("leader.doc_id")).otherwise(
        F.col("doc_id")
    )
    return labelled.select(
        "doc_id",
        F.coalesce("size", F.lit(0)).alias("n_shingles"),
        component_id.alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8, group_size: int = 128
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component of :func:`find_similarity_components`.

    Ties are broken by the smallest text digest, and duplicate rows are reduced to one. All rows without words
    are kept.
    """
    components = _find_text_components(
        documents, width, _to_fraction(threshold), group_size
    )
    representatives = components.filter(F.col("digest") == F.col("leader.digest"))
    sort_key = F.struct(F.isnull("doc_id"), "doc_id")
    non_blank = documents.filter(_has_words()).select(
        F.struct("*").alias("document"), sort_key.alias("rank"), _text_digest()
    )
    deduplicated = non_blank.groupBy("digest").agg(
        F.min_by("document", "rank").alias("document")
    )
    return (
        deduplicated.join(representatives, "digest", "left_semi")
        .select("document.*")
        .union(documents.filter(~_has_words()))
    )


def find_similar_pairs(
    documents: DataFrame, width: int = 5, threshold: float = 0.8, group_size: int = 128
) -> DataFrame:
    """Return each linked pair of distinct texts once, as ``doc_id``, ``other_doc_id`` and ``similarity``.

    Exact duplicates are represented by their smallest id; see :func:`find_duplicate_representatives`. A cluster of
    near-duplicates has quadratically many pairs, so prefer :func:`find_similarity_components` when only the
    components are needed.
    """
    exact_threshold = _to_fraction(threshold)
    with shuffles_freed_early(documents.sparkSession):
        texts, shingle_sets = _build_distinct_shingle_sets(
            documents, width, exact_threshold
        )
        groups = materialize(
            build_groups(_get_linkable_sets(shingle_sets), exact_threshold, group_size),
            "groups",
        )
        edges = materialize(
            open_groups(
                find_candidate_group_pairs(groups),
                groups,
                exact_threshold,
                spanning=False,
            ),
            "links",
        )
        release(shingle_sets, groups)
    id_lookup = texts.select("set_id", "doc_id")
    doc_pairs = edges.join(id_lookup.toDF("a", "id_a"), "a").join(
        id_lookup.toDF("b", "id_b"), "b"
    )
    sorted_ids = F.array_sort(F.array("id_a", "id_b"))
    return doc_pairs.select(
        sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_doc_id"), "similarity"
    )


def find_duplicate_representatives(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``representative_id`` used for it in :func:`find_similar_pairs`.

    The representative is the smallest id with identical text. A row without words represents itself.
    Duplicate rows are preserved, and empty input returns no rows.
    """
    digests = materialize(
        documents.select("doc_id", _text_digest(), _has_words().alias("has_words")),
        "digests",
    )
    grouped = with_group_totals(
        digests, ["digest"], ["doc_id"], first_id=F.min("doc_id")
    )
    representative = F.when(F.col("has_words"), F.col("first_id")).otherwise(
        F.col("doc_id")
    )
    return grouped.select("doc_id", representative.alias("representative_id"))


def _find_text_components(
    documents: DataFrame, width: int, threshold: Fraction, group_size: int
) -> DataFrame:
    """Return the ``digest``, shingle set ``size`` and component ``leader`` of each distinct non-blank text."""
    with shuffles_freed_early(documents.sparkSession):
        texts, shingle_sets = _build_distinct_shingle_sets(documents, width, threshold)
        clusters = _find_large_clusters(
            _get_linkable_sets(shingle_sets), threshold, group_size
        )
        cluster_columns = {
            "settled": F.isnotnull("cluster"),
            "family": F.coalesce("cluster", "family"),
        }
        regrouped = (
            _get_linkable_sets(shingle_sets)
            .join(clusters, "set_id", "left")
            .withColumns(cluster_columns)
            .drop("cluster")
        )
        groups = materialize(build_groups(regrouped, threshold, group_size), "groups")
        edges = open_groups(
            find_candidate_group_pairs(groups), groups, threshold, spanning=True
        )
        components = connected_components(edges.union(clusters))

        labelled = texts.join(shingle_sets.select("set_id", "size"), "set_id")
        labelled = labelled.join(
            components.toDF("set_id", "component"), "set_id", "left"
        )
        labelled = labelled.withColumn("component", F.coalesce("component", "set_id"))
        representative = F.min(
            F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
        )
        with_representative = with_group_totals(
            labelled, ["component"], ["set_id"], leader=representative
        )
        text_components = materialize(
            with_representative.select("digest", "size", "leader"), "classes"
        )
        release(texts, shingle_sets, clusters, groups, components)
    return text_components


def _build_distinct_shingle_sets(
    documents: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Materialize the distinct non-blank texts, each with its smallest id, and their shingle sets."""
    if width < 1:
        raise ValueError("A shingle has at least one word.")
    by_digest = (
        documents.filter(_has_words())
        .select("doc_id", "text", _text_digest())
        .groupBy("digest")
    )
    deduplicated = by_digest.agg(
        F.min("doc_id").alias("doc_id"), F.first("text").alias("text")
    )
    with_set_id = deduplicated.withColumn("set_id", F.monotonically_increasing_id())
    texts, metrics = materialize_with_metrics(
        with_set_id, "texts", "zstd", text_bytes=F.sum(F.octet_length("text"))
    )
    return texts, find_shared_shingles(
        texts, metrics["text_bytes"] or 0, width, threshold
    )


def _find_large_clusters(
    shingle_sets: DataFrame, threshold: Fraction, group_size: int
) -> DataFrame:
    """Find large clusters in a fast first pass and return a materialized table of ``set_id`` and ``cluster``.

    This pass compares each group of a large family only with its neighbours, which takes linear time. The
    full search can then skip all pairs within a cluster, since they are already connected.
    """
    with_family_size = with_group_totals(
        shingle_sets, ["family"], ["set_id"], members=F.count("*")
    )
    large_family_sets = materialize(
        with_family_size.filter(F.col("members") > group_size).drop("members"),
        "crowded",
    )
    groups = materialize(
        build_groups(large_family_sets, threshold, group_size), "groups"
    )
    components = connected_components(
        open_groups(pair_neighbouring_groups(groups), groups, threshold, spanning=True)
    )
    with_component_size = with_group_totals(
        components, ["component"], ["node"], members=F.count("*")
    )
    large_components = with_component_size.filter(F.col("members") > group_size).select(
        "node", "component"
    )
    clusters = materialize(large_components.toDF("set_id", "cluster"), "clusters")
    release(large_family_sets, groups, components)
    return clusters


def _get_linkable_sets(shingle_sets: DataFrame) -> DataFrame:
    return shingle_sets.filter(F.isnotnull("family")).withColumn(
        "settled", F.lit(False)
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(10**6)


def _text_digest() -> Column:
    return sha256_digest(text_or_empty()).alias("digest")


def _has_words() -> Column:
    return text_or_empty().rlike(r"[^\x20\x09-\x0D]")
