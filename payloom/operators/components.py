"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.workspace import materialize, materialize_with_metrics, release

# Reusing priorities lets large clusters, which hold the lowest ones, absorb their neighbours immediately.
# Periodic reseeding preserves the convergence guarantee for any graph topology.
_STEPS_PER_DRAW = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and its ``component`` label for each node in the undirected ``edges`` (two non-null columns).

    The label is one of the component's nodes. Each iteration merges every node into the member of its
    neighbourhood with the lowest random priority, which shrinks the graph by a constant factor. Even a
    long chain therefore takes a logarithmic number of iterations, and the total cost is a small multiple
    of the first. Each join reads two materialized tables so that AQE can split the skewed partition
    of a high-degree node. Self-loops are ignored.
    """
    remaining, edge_count = _simplify_edges(edges.toDF("a", "b"))
    leader_mappings = []
    while edge_count:
        leaders = materialize(
            _choose_leaders(remaining, seed=len(leader_mappings) // _STEPS_PER_DRAW),
            "leaders",
        )
        leader_mappings.append(leaders)
        contracted = remaining.join(leaders.toDF("a", "leader_a"), "a").join(
            leaders.toDF("b", "leader_b"), "b"
        )
        previous = remaining
        remaining, edge_count = _simplify_edges(
            contracted.select("leader_a", "leader_b").toDF("a", "b")
        )
        release(previous)

    labels = (leader_mappings[-1] if leader_mappings else remaining).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings[:-1]):
        joined = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    components = materialize(labels, "components")
    release(remaining, *leader_mappings)
    return components


def _simplify_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicates, and return the materialized edges and their count."""
    pairs = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    distinct_edges, metrics = materialize_with_metrics(
        pairs.distinct(), "links", count=F.count("*")
    )
    return distinct_edges, metrics["count"]


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), col).alias("priority"), F.col(col).alias("leader")
        )
        for col in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))
