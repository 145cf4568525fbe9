"""Page filtering based on URL allow/block rules and host reputation in the link graph.

Trust propagates from trusted hosts along their outgoing links (TrustRank; Gyöngyi, Garcia-Molina and Pedersen,
VLDB 2004). Distrust propagates backwards from blocked hosts to the hosts that link to them (Anti-TrustRank;
Krishnan and Raj, AIRWeb 2006).
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.operators.projection import union_all
from payloom.operators.salting import salted_lookup
from payloom.session import shuffle_partitions
from payloom.workspace import cached, materialize, materialize_with_metrics, release

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_SENDER_KEY_COLUMNS = ["verdict", "host"]
_MIN_LINKS_PER_TASK = 20_000
# Score tolerance for classifying pages: a fraction of the blocking threshold, with a floor for a threshold of 0.
_THRESHOLD_SHARE = 0.001
_MIN_TOLERANCE = 1e-12


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose paths start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def classify_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    min_distrust: float = 0.1,
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``trust`` and ``distrust``.
    The longest matching rule applies, and block rules take precedence on ties. If no rule matches, a page is
    blocked when its host's distrust is at least ``min_distrust`` and strictly greater than its trust. Both scores
    are within ``min_distrust / 1000`` of their converged values, regardless of the number of seeds.

    A host is a seed if the rules give a majority of its pages the same verdict. ``seeds`` (``host``, ``verdict``)
    supplies additional seeds. A null URL, or one without ``://``, has an empty host and path and is allowed. Null
    or empty HTML has no links. Duplicate rows and rows with a null id are preserved. Empty input returns no rows.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    linked_hosts = F.array_distinct(
        F.transform(
            F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN)), _lower_ascii
        )
    )
    parsed = pages.select(
        "page_id",
        _lower_ascii(host).alias("host"),
        path.alias("path"),
        linked_hosts.alias("linked"),
    )
    with_rules = materialize(parsed.withColumn("ruling", _match_rule(rules)), "pages")

    pages_with_host = with_rules.filter(F.col("host") != "")
    rule_verdict = F.col("ruling.verdict")
    majority_verdicts = [
        F.when(2 * F.count_if(rule_verdict == verdict) > F.count("*"), verdict)
        for verdict in ("allow", "block")
    ]
    all_seeds = pages_with_host.groupBy("host").agg(
        F.coalesce(*majority_verdicts).alias("verdict")
    )
    if seeds is not None:
        all_seeds = all_seeds.union(
            seeds.select(_lower_ascii(F.col("host")), "verdict")
        )
    tolerance = max(_THRESHOLD_SHARE * min_distrust, _MIN_TOLERANCE)
    scores = compute_host_reputation(
        pages_with_host.select("host", F.explode("linked")),
        all_seeds,
        tolerance=tolerance,
    )

    scored = salted_lookup(
        with_rules.drop("linked"), scores, ["host"], ["page_id", "path"]
    )
    scored = scored.fillna(0.0, ["trust", "distrust"])
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce(
        rule_verdict, F.when(is_distrusted, "block").otherwise("allow")
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        verdict.alias("verdict"),
        "trust",
        "distrust",
    )


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    links_per_shard: int = 50_000,
) -> DataFrame:
    """Return ``host``, ``trust`` and ``distrust`` for the hosts reachable from ``seeds`` (``host``, ``verdict``).

    ``links`` has a source and a target host column. Links are deduplicated; nulls and self-links are ignored.
    Both scores are personalized PageRank, scaled so that every seed starts at 1 regardless of graph size. In each
    iteration, a host propagates ``damping`` times the score it just received, split evenly across its links.
    Iteration stops once the remaining change to each score, summed over all hosts, is at most ``tolerance``.

    Both directions are computed in the same jobs, and each iteration is materialized. Edges are partitioned once
    and cached, so iterations shuffle only scores. To limit skew, a high-degree host's edges are sharded and its
    score is replicated to each shard.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "Scores only settle with a damping below 1 and a tolerance above 0."
        )
    directions = F.array(
        F.struct(
            F.lit("allow").alias("verdict"),
            F.col("source").alias("host"),
            F.col("target").alias("receiver"),
        ),
        F.struct(
            F.lit("block").alias("verdict"),
            F.col("target").alias("host"),
            F.col("source").alias("receiver"),
        ),
    )
    external_links = (
        links.toDF("source", "target")
        .filter(F.col("source") != F.col("target"))
        .distinct()
    )
    directed_links, link_metrics = materialize_with_metrics(
        external_links.select(F.inline(directions)), "host-links", links=F.count("*")
    )
    degrees = materialize(
        directed_links.groupBy(*_SENDER_KEY_COLUMNS).agg(F.count("*").alias("degree")),
        "host-degrees",
    )
    num_shards = F.ceil(F.col("degree") / links_per_shard)
    num_partitions = min(
        link_metrics["links"] // _MIN_LINKS_PER_TASK + 1,
        shuffle_partitions(links.sparkSession),
    )
    edges = (
        salted_lookup(directed_links, degrees, _SENDER_KEY_COLUMNS, ["receiver"])
        .select(
            *_SENDER_KEY_COLUMNS,
            F.pmod(F.xxhash64("receiver"), num_shards).alias("shard"),
            "receiver",
        )
        .repartition(num_partitions, *_SENDER_KEY_COLUMNS, "shard")
        .sortWithinPartitions(*_SENDER_KEY_COLUMNS, "shard")
    )

    totals = {
        name: F.coalesce(
            F.sum(F.when(F.col("verdict") == verdict, F.col("score"))), F.lit(0.0)
        )
        for name, verdict in (("trust", "allow"), ("distrust", "block"))
    }
    initial_scores = (
        seeds.select(*_SENDER_KEY_COLUMNS)
        .dropna()
        .distinct()
        .withColumn("score", F.lit(1.0))
    )
    delta, delta_totals = materialize_with_metrics(
        initial_scores, "reputation", **totals
    )
    deltas = [delta]
    with cached(edges):
        # Each delta is at most ``damping`` times the previous one, so a geometric series bounds the remaining error.
        while (
            link_metrics["links"]
            and max(delta_totals.values()) * damping / (1 - damping) > tolerance
        ):
            contributions = delta.join(degrees, _SENDER_KEY_COLUMNS).select(
                *_SENDER_KEY_COLUMNS,
                F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("shard"),
                (damping * F.col("score") / F.col("degree")).alias("share"),
            )
            messages = edges.join(contributions, [*_SENDER_KEY_COLUMNS, "shard"])
            next_delta = messages.groupBy(
                "verdict", F.col("receiver").alias("host")
            ).agg(F.sum("share").alias("score"))
            delta, delta_totals = materialize_with_metrics(
                next_delta, "reputation", **totals
            )
            deltas.append(delta)

    summed = (
        union_all(deltas)
        .groupBy("host")
        .agg(*(total.alias(name) for name, total in totals.items()))
    )
    scores = materialize(summed, "reputation")
    release(directed_links, degrees, *deltas)
    return scores


def _match_rule(rules: Sequence[Rule]) -> Column:
    """Return the highest-priority ``rule`` matching ``host`` and ``path`` with its ``verdict``, or null if none."""

    def when_matches(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            _lower_ascii(F.lit(f".{rule.host}"))
        )
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)

    by_priority = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    return F.coalesce(
        *map(when_matches, by_priority),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
