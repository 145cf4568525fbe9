"""An exact, distributed set similarity join based on the token-group matrix (Li, Yu and Koudas, VLDB 2021).

Similar sets are partitioned into groups of bounded size, and each group stores the union of its members' tokens.
No member can share more tokens with a query than that union does, so one comparison gives an upper bound on the
query's similarity to every member. A group is searched only for queries whose bound meets the threshold.

The matrix is sparse and is stored by group. Prefix filtering avoids computing most of the bounds: similar sets
must share one of their rarest tokens, so a join on those tokens finds all candidate groups.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.llm.shingles import distinct
from payloom.llm.tasks import to_list_array
from payloom.operators.salting import with_group_totals

_TOKENS_PER_GROUP = 250_000
_TOKENS_PER_STEP = 16_384
_LINKS_PER_BATCH = 50_000
_GROUP_SCHEMA = (
    "group_id long, clan long, family long, part long, settled boolean, probes array<long>, postings array<long>, "
    "set_ids array<long>, sizes array<long>, tokens array<long>, holders binary"
)


class _Group(NamedTuple):
    """A group's members, the sorted union of their tokens, and a membership bitmap for each token."""

    set_ids: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    holders: np.ndarray

    @classmethod
    def read(cls, record: pa.StructScalar) -> "_Group":
        set_ids, sizes, tokens = (
            record[name].values.to_numpy() for name in ("set_ids", "sizes", "tokens")
        )
        bitmaps = np.frombuffer(record["holders"].as_buffer(), np.uint8)
        return cls(set_ids, sizes, tokens, bitmaps.reshape(len(tokens), -1))

    def held(self, token_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the 0/1 token-by-member matrix for ``token_indices``, in chunks with a bounded row count."""
        for start in range(0, len(token_indices), _TOKENS_PER_STEP):
            bits = self.holders[token_indices[start : start + _TOKENS_PER_STEP]]
            yield np.unpackbits(bits, axis=1, count=len(self.set_ids)).astype(
                np.float32
            )


def build_groups(sets: DataFrame, threshold: Fraction, group_size: int) -> DataFrame:
    """Hash-partition each family of ``sets`` into groups of about ``group_size`` members, or fewer for large sets.

    ``sets`` has the columns of :func:`payloom.llm.shingles.find_shared_shingles`, plus ``settled``, which marks
    a family that is known to be connected and is identified by one of its set ids. The groups of such a family
    share one ``clan`` id and are never compared with each other. Every other group gets its own ``clan`` id.
    """

    def build(members: pa.Table) -> pa.Table:
        return _build_group(members, threshold)

    load = F.greatest(F.lit(1 / group_size), F.col("size") / _TOKENS_PER_GROUP)
    num_parts = F.ceil(F.sum(load.cast("decimal(18,9)"))).cast("long")
    with_part_counts = with_group_totals(
        sets, ["family", "settled"], ["set_id"], parts=num_parts
    )
    partitioned = with_part_counts.withColumn(
        "part", F.pmod(F.xxhash64("family", "set_id"), "parts")
    )
    return partitioned.groupBy("family", "settled", "part").applyInArrow(
        build, _GROUP_SCHEMA
    )


def find_candidate_group_pairs(groups: DataFrame) -> DataFrame:
    """Return the group pairs (``left``, ``right``) that may link sets not already known to be connected.

    Tokens are deduplicated per ``clan`` before the join, so a large near-duplicate cluster counts once
    no matter how many groups it spans.
    """
    probes = groups.select(
        F.explode("probes").alias("token"), F.col("clan").alias("asking")
    ).distinct()
    postings = groups.select(
        F.explode("postings").alias("token"), F.col("clan").alias("asked")
    ).distinct()
    matches = probes.join(postings, "token").filter(F.col("asking") != F.col("asked"))
    cluster_pairs = (
        matches.select(F.least("asking", "asked"), F.greatest("asking", "asked"))
        .toDF("lower", "upper")
        .distinct()
    )
    cluster_groups = groups.select("clan", "group_id")
    cross_pairs = cluster_pairs.join(
        cluster_groups.toDF("lower", "left"), "lower"
    ).join(cluster_groups.toDF("upper", "right"), "upper")
    self_pairs = groups.filter(~F.col("settled")).select(
        F.col("group_id").alias("left"), F.col("group_id").alias("right")
    )
    return self_pairs.unionByName(cross_pairs.select("left", "right"))


def pair_neighbouring_groups(groups: DataFrame) -> DataFrame:
    """Pair each group with itself and with its parent in a binary tree over the parts of its family."""
    self_and_parent = F.array_distinct(F.array("part", F.shiftright("part", 1)))
    children = groups.select(
        "family",
        F.explode(self_and_parent).alias("part"),
        F.col("group_id").alias("left"),
    )
    parents = groups.select("family", "part", F.col("group_id").alias("right"))
    return children.join(parents, ["family", "part"]).select("left", "right")


def open_groups(
    pairs: DataFrame, groups: DataFrame, threshold: Fraction, spanning: bool
) -> DataFrame:
    """Query each pair's right group with its left group's members and return edges between similar sets.

    Each edge has the set ids ``a`` and ``b`` and their ``similarity``. With ``spanning``, each group pair instead
    returns at most one edge per member, without ``similarity``, preserving the same connected components.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            for queries, group in zip(batch["queries"], batch["group"]):
                if (
                    edges := _search_group(
                        _Group.read(queries), _Group.read(group), threshold, spanning
                    )
                ) is not None:
                    buffer.append(edges)
                    buffered_rows += len(edges)
                if buffered_rows >= _LINKS_PER_BATCH:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    group_structs = groups.select("group_id", F.struct(*_Group._fields))
    joined = pairs.join(group_structs.toDF("left", "queries"), "left").join(
        group_structs.toDF("right", "group"), "right"
    )
    schema = "a long, b long" if spanning else "a long, b long, similarity double"
    return joined.select("queries", "group").mapInArrow(search, schema)


def _build_group(members: pa.Table, threshold: Fraction) -> pa.Table:
    set_ids = members["set_id"].to_numpy()
    sizes = members["size"].to_numpy()
    shared = [tokens.values.to_numpy() for tokens in members["shared"]]
    union = distinct(np.concatenate(shared))
    bitmaps = np.zeros((len(union), (len(shared) + 7) // 8), np.uint8)
    for member, tokens in enumerate(shared):
        bitmaps[np.searchsorted(union, tokens), member // 8] |= 0x80 >> member % 8

    def get_prefix_tokens(min_overlap_ratio: Fraction) -> np.ndarray:
        """Return the prefix tokens. A set must contain at least one to cover ``min_overlap_ratio`` of a member."""
        min_overlaps = (ceil(min_overlap_ratio * size) for size in sizes.tolist())
        return distinct(
            np.concatenate(
                [
                    tokens[: max(len(tokens) - n + 1, 0)]
                    for tokens, n in zip(shared, min_overlaps)
                ]
            )
        )

    # At Jaccard threshold t, a matching pair's overlap is at least t of the larger set and 2t / (1 + t) of the smaller.
    arrays = {
        "probes": get_prefix_tokens(threshold),
        "postings": get_prefix_tokens(2 * threshold / (1 + threshold)),
    }
    arrays |= {"set_ids": set_ids, "sizes": sizes, "tokens": union}
    group_keys = members.select(["family", "part", "settled"]).slice(0, 1).to_pydict()
    group_id = [int(set_ids.min())]
    return pa.table(
        {
            "group_id": group_id,
            "clan": group_keys["family"] if group_keys["settled"][0] else group_id,
        }
        | group_keys
        | {
            name: to_list_array(values, [0, len(values)])
            for name, values in arrays.items()
        }
        | {"holders": [bitmaps.tobytes()]}
    )


def _search_group(
    queries: _Group, group: _Group, threshold: Fraction, spanning: bool
) -> pa.RecordBatch | None:
    def meets_threshold(overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        return overlap * threshold.denominator >= union * threshold.numerator

    _, query_indices, group_indices = np.intersect1d(
        queries.tokens, group.tokens, assume_unique=True, return_indices=True
    )
    overlap_bounds = np.zeros(len(queries.sizes), np.int64)
    for membership in queries.held(query_indices):
        overlap_bounds += membership.sum(axis=0).astype(np.int64)
    is_candidate = meets_threshold(
        overlap_bounds,
        queries.sizes + np.maximum(group.sizes.min() - overlap_bounds, 0),
    )
    if not is_candidate.any():
        return None

    query_ids = queries.set_ids[is_candidate]
    overlaps = np.zeros((len(query_ids), len(group.set_ids)), np.int64)
    for query_membership, membership in zip(
        queries.held(query_indices), group.held(group_indices)
    ):
        overlaps += (query_membership[:, is_candidate].T @ membership).astype(np.int64)
    unions = queries.sizes[is_candidate, None] + group.sizes - overlaps
    is_match = meets_threshold(overlaps, unions)
    if queries.set_ids[0] == group.set_ids[0]:
        is_match &= query_ids[:, None] < group.set_ids
    if not is_match.any():
        return None
    rows, columns = np.nonzero(is_match)
    if spanning:
        return _to_star_edges(query_ids[rows], group.set_ids[columns])
    similarity = overlaps[is_match] / unions[is_match]
    return pa.record_batch(
        {"a": query_ids[rows], "b": group.set_ids[columns], "similarity": similarity}
    )


def _to_star_edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Replace the edges (``a``, ``b``) with one edge from each set to the minimum id in its connected component."""
    set_ids, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    neighbours = np.roll(endpoints, len(a))
    labels = np.arange(len(set_ids))
    while (labels[endpoints] != labels[neighbours]).any():
        np.minimum.at(labels, endpoints, labels[neighbours])
        labels = labels[labels]
    is_leaf = labels != np.arange(len(set_ids))
    return pa.record_batch({"a": set_ids[is_leaf], "b": set_ids[labels[is_leaf]]})
