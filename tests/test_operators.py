"""Tests comparing generic operators with brute-force references, including on skewed keys."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payloom.analytics.merchants import cluster_merchant_names
from payloom.operators.components import connected_components
from payloom.operators.pagerank import pagerank
from payloom.operators.percentiles import exact_percentiles
from payloom.operators.running import (
    RunningAggregate,
    detect_hot_keys,
    with_global_row_number,
    with_running_aggregates,
)
from payloom.operators.salting import with_group_totals
from tests.support import assert_same_rows, assert_same_table, event, tuples_of

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


def largest_task_share(df):
    partition_counts = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_counts.values()) / partition_counts.total()


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where half the rows have a null key and all rows share one timestamp."""
    return spark.range(20_000).selectExpr(
        "if(id % 2 = 0, null, id % 999) as key", "0 as at", "id", "id % 7 as value"
    )


def test_detect_hot_keys_respects_min_rows(lopsided):
    assert detect_hot_keys(lopsided, ["key"], min_rows=50_000) is None
    hot_key_rows = lopsided.filter(detect_hot_keys(lopsided, ["key"], min_rows=2_000))
    assert hot_key_rows.select("key").distinct().collect() == [(None,)]


def test_skew_aware_running_aggregates_match_plain_windows_and_split_hot_key(
    lopsided, configure
):
    configure(NO_COALESCE_SETTINGS)
    sparse_min = RunningAggregate(
        F.min, F.when(F.col("id") % 9000 == 2, F.col("id")), within=("value",)
    )
    aggregates = {
        "sum": RunningAggregate(F.sum, F.col("value")),
        "last": RunningAggregate(F.max, F.array("id")),
        "rare": sparse_min,
    }
    baseline = with_running_aggregates(
        lopsided, ["key"], ["at", "id"], aggregates, crowded=None
    )
    skew_aware = with_running_aggregates(
        lopsided,
        ["key"],
        ["at", "id"],
        aggregates,
        detect_hot_keys(lopsided, ["key"], 2_000),
    )
    assert_same_table(skew_aware, baseline)
    assert largest_task_share(skew_aware) < 0.35 < 0.5 < largest_task_share(baseline)


def test_global_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure(NO_COALESCE_SETTINGS)
    numbered = with_global_row_number(spark.range(500), [F.desc("id")], "place")
    assert tuples_of(numbered) == [(value, 500 - value) for value in range(500)]


def test_salted_group_totals_match_window_sum_without_partition_skew(
    lopsided, configure
):
    configure(NO_COALESCE_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = lopsided.fillna(-1)
    result = with_group_totals(df, ["key"], spread_by=["id"], total=F.sum("value"))
    assert_same_table(
        result, df.withColumn("total", F.expr("sum(value) over (partition by key)"))
    )
    assert largest_task_share(result) < 0.2


def test_percentiles_are_exact(spark):
    rng = random.Random(5)
    groups = {
        "single": [-3],
        "twenty": list(range(20)),
        "tied": [7] * 50 + [9] * 50,
        "wide": [rng.randint(-(10**7), 10 ** rng.randint(1, 11)) for _ in range(999)],
    }
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key",
        "value",
    )

    def percentile(values, percent):
        return min(
            value
            for value in values
            if 100 * sum(other <= value for other in values) >= percent * len(values)
        )

    expected = [
        (key, *(percentile(values, percent) for percent in (50, 95, 100)))
        for key, values in groups.items()
    ]
    assert tuples_of(
        exact_percentiles(df, ["key"], "value", {"a": 50, "b": 95, "c": 100})
    ) == sorted(expected)


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


def test_connected_components_on_long_chain_hub_and_random_edges(spark):
    rng = random.Random(2)
    chain_edges = [(f"chain{step}", f"chain{step + 1}") for step in range(300)]
    hub_edges = [(f"spoke{spoke}", "hub") for spoke in range(300)]
    random_edges = [tuple(map(str, rng.sample(range(400), 2))) for _ in range(200)]
    edges = (
        chain_edges
        + hub_edges
        + random_edges
        + [edge[::-1] for edge in random_edges[:20]]
    )

    labels = tuples_of(
        connected_components(make_df(spark, [*edges, ("alone", "alone")], "a", "b"))
    )
    members_by_component = {}
    for node, component in labels:
        members_by_component.setdefault(component, set()).add(node)
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes)
    assert set(map(frozenset, members_by_component.values())) == reference_components(
        nodes, edges
    )
    assert all(
        component in members for component, members in members_by_component.items()
    )


def test_pagerank_matches_power_iteration_with_sharded_hubs_and_dangling_nodes(spark):
    rng, size = random.Random(4), 60
    edges = [(0, node) for node in range(1, size)]
    edges += [(rng.randrange(30), rng.randrange(size)) for _ in range(90)]
    adjacency = np.zeros((size, size))
    for source, target in edges:
        adjacency[source, target] = 1
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / size
    )
    scores = np.full(size, 1 / size)
    for _ in range(20):
        scores = 0.15 / size + 0.85 * scores @ transitions

    expected = zip(
        range(size),
        scores.tolist(),
        adjacency.sum(axis=0).tolist(),
        out_degree.ravel().tolist(),
    )
    assert_same_rows(
        tuples_of(pagerank(make_df(spark, edges, "a", "b"), links_per_shard=8)),
        list(expected),
    )


def test_merchant_clusters_match_all_pairs_comparison(table):
    def normalize(name):
        return " ".join(word for word in name.lower().split(" ") if word)

    def is_within_one_edit(left, right):
        short, long = sorted((normalize(left), normalize(right)), key=len)
        if len(short) == len(long):
            return sum(a != b for a, b in zip(short, long)) <= 1
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    rng = random.Random(9)
    raw_names = [
        "".join(rng.choices("abcÉ🎁 ", k=rng.randint(4, 6))) for _ in range(300)
    ]
    raw_names += [
        "x",
        "y",
        " Cafe  Rio ",
        "cafe rio",
        "Café Rio",
        "Café Rio",
        "\t",
        "z" * 900,
        "z" * 450 + "y" + "z" * 450,
    ]
    names = {name for name in raw_names if normalize(name)}
    expected = []
    for cluster in reference_components(
        names, [pair for pair in combinations(names, 2) if is_within_one_edit(*pair)]
    ):
        canonical_name = min(cluster, key=lambda name: (-raw_names.count(name), name))
        expected += [
            (
                name,
                raw_names.count(name),
                canonical_name,
                sum(map(raw_names.count, cluster)),
            )
            for name in cluster
        ]

    excluded = [
        event(counterparty_name=None),
        event(counterparty_name="  "),
        event(source_system="bill_payments"),
    ]
    events = table(
        "payment_events",
        [event(counterparty_name=name) for name in raw_names] + excluded,
    )
    assert tuples_of(cluster_merchant_names(events)) == sorted(expected)


def test_very_long_merchant_names_are_compared_without_truncation(table):
    name = "".join(random.Random(4).choices("abc", k=150_000))
    variants = [name, name[:70_000] + name[70_001:], name[:-2] + "xy"]
    clusters = cluster_merchant_names(
        table(
            "payment_events", [event(counterparty_name=variant) for variant in variants]
        )
    )
    assert dict(tuples_of(clusters, "counterparty_name", "group_txn_count")) == dict(
        zip(variants, [2, 2, 1])
    )
