"""PageRank by power iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.functions.amounts import exact_sum
from payloom.operators.projection import union_all
from payloom.operators.salting import salted_lookup
from payloom.session import shuffle_partitions
from payloom.workspace import cached, materialize, materialize_with_metrics, release

_MIN_EDGES_PER_TASK = 20_000


def pagerank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = 50_000,
) -> DataFrame:
    """Compute PageRank over the directed ``edges`` (two non-null columns; duplicates are dropped).

    Returns ``node``, ``score``, ``in_degree`` and ``out_degree``. Scores start uniform and always sum
    to 1, because the score of dangling nodes (no outgoing edges) is redistributed across all nodes.

    Edges are partitioned once and cached, so each iteration shuffles only scores. The edges of a high-degree
    node are split into shards, with its score replicated to each, and incoming contributions are
    summed map-side before the shuffle. Scores are materialized after every iteration.
    """
    edges = materialize(edges.toDF("source", "target").distinct(), "links")
    is_dangling = F.col("out_degree") == 0
    nodes, counts = materialize_with_metrics(
        _degrees(edges),
        "nodes",
        nodes=F.count("*"),
        dead_ends=F.count_if(is_dangling),
        links=exact_sum("out_degree"),
    )
    num_nodes = max(counts["nodes"], 1)
    num_shards = F.ceil(F.col("out_degree") / links_per_shard)
    num_partitions = min(
        counts["links"] // _MIN_EDGES_PER_TASK + 1,
        shuffle_partitions(edges.sparkSession),
    )
    sharded_edges = (
        salted_lookup(
            edges,
            nodes.select(F.col("node").alias("source"), "out_degree"),
            ["source"],
            ["target"],
        )
        .select(
            "source",
            F.pmod(F.xxhash64("target"), num_shards).alias("shard"),
            F.col("target").alias("node"),
        )
        .repartition(num_partitions, "source", "shard")
        .sortWithinPartitions("source", "shard")
    )

    outgoing_columns = [
        F.col("node").alias("source"),
        F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("shard"),
        (F.col("score") / F.col("out_degree")).alias("share"),
    ]
    incoming_score = F.coalesce(F.sum("share"), F.lit(0.0)) * damping
    degree_aggs = [F.max(name).alias(name) for name in ("in_degree", "out_degree")]
    dangling_mass_agg = F.coalesce(
        F.sum(F.when(is_dangling, F.col("score"))), F.lit(0.0)
    )

    scores = nodes.withColumn("score", F.lit(1 / num_nodes))
    dangling_mass = counts["dead_ends"] / num_nodes
    with cached(sharded_edges):
        for iteration in range(iterations):
            base_score = (1 - damping + damping * dangling_mass) / num_nodes
            contribs = sharded_edges.join(
                scores.filter(~is_dangling).select(*outgoing_columns),
                ["source", "shard"],
            )
            per_node = union_all([nodes, contribs.select("node", "share")]).groupBy(
                "node"
            )
            updated = per_node.agg(
                (incoming_score + base_score).alias("score"), *degree_aggs
            )
            previous = scores
            scores, metrics = materialize_with_metrics(
                updated, "scores", stranded=dangling_mass_agg
            )
            dangling_mass = metrics["stranded"]
            if iteration:
                release(previous)
    if iterations:
        release(edges, nodes)
    return scores.select("node", "score", "in_degree", "out_degree")


def _degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("is_target", "node")
    )
    in_degree = F.sum("is_target")
    return endpoints.groupBy("node").agg(
        in_degree.alias("in_degree"), (F.count("*") - in_degree).alias("out_degree")
    )
