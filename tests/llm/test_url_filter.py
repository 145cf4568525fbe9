"""Tests for URL rules and trust/distrust propagation in the host graph. All hosts are fictitious."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from payloom.llm import queries
from payloom.llm.url_filter import Rule, compute_host_reputation, classify_pages
from tests.llm.support import make_df
from tests.support import assert_same_rows, sample_data, tuples_of

PAGE_SCHEMA = "page_id long, url string, html string"
VERDICT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def reference_verdict(page_id, url):
    schemeless_url = (url or "").partition("://")[2]
    host = re.split("[/?#]", schemeless_url)[0]
    path, host = (
        re.split("[?#]", schemeless_url[len(host) :])[0],
        host.encode().lower().decode(),
    )
    matching_rules = [
        r
        for r in queries.URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(matching_rules, key=lambda r: len(r.host + r.path), default=None)
    return (
        page_id,
        host,
        path,
        rule and rule.host + rule.path,
        rule.verdict if rule else "allow",
    )


def make_page(host, *linked_hosts):
    return (
        0,
        f"https://{host}/",
        "".join(
            f'<a class="x" HREF="https://{target.upper()}/a">'
            for target in linked_hosts
        ),
    )


def test_sample_verdicts_match_reference(spark, natively):
    pages = tuples_of(
        pq.read_table(f"{sample_data('sf0.01')}/pages.parquet"), "page_id", "url"
    )
    verdicts = tuples_of(
        natively(queries.url_verdicts(spark, sample_data("sf0.01"))), *VERDICT_COLUMNS
    )
    assert len(verdicts) == len(pages)
    for actual, expected in zip(verdicts, (reference_verdict(*row) for row in pages)):
        assert actual[:4] == expected[:4] and actual[4] in (
            [expected[4]] if expected[3] else ["allow", "block"]
        )


def test_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "HTTP://WWW.Example.NET/en/1?x#y",
        "https://example.net/EN/",
        "https://notexample.net/en/",
        "https://bare.net",
        "https://query.net?to=http://example.com/de/",
        "ftp://ÄB.org/fr/\nx",
        "https://example.net:80/",
        "https://long.org/fr/" + "x" * 300_000,
    ]
    pages = [
        (page_id, url, [None, "", "<a " * 50_000][page_id % 3])
        for page_id, url in enumerate(urls)
    ]
    pages += [pages[3], (None, urls[3], None)]
    verdicts_df = classify_pages(make_df(spark, pages, PAGE_SCHEMA), queries.URL_RULES)
    assert_same_rows(
        tuples_of(verdicts_df, *VERDICT_COLUMNS),
        [reference_verdict(*row[:2]) for row in pages],
    )
    assert tuples_of(classify_pages(make_df(spark, [], PAGE_SCHEMA), [])) == []


def test_distrust_propagates_to_linking_hosts_unless_outweighed_by_trust(spark):
    pages = [
        make_page("spam.test", "victim.test"),
        make_page("farm.test", "spam.test", "spam.test", "farm.test"),
        make_page("feeder.test", "farm.test"),
        make_page("news.test", "spam.test"),
        make_page("library.test", "news.test"),
        make_page("victim.test"),
        make_page("unlinked.test"),
    ]
    rules = [Rule("allow", "spam.test"), Rule("block", "spam.test")]
    seeds = make_df(
        spark, [("LIBRARY.test", "allow")], "name string, ruling string"
    ).selectExpr("name AS host", "ruling AS verdict")
    verdicts = tuples_of(
        classify_pages(make_df(spark, pages, PAGE_SCHEMA), rules, seeds),
        "host",
        "verdict",
    )
    assert [host for host, verdict in verdicts if verdict == "block"] == [
        "farm.test",
        "feeder.test",
        "spam.test",
    ]


def test_isolated_seeds_do_not_affect_scores_or_verdicts(spark):
    pages = [
        make_page("feeder.test", "farm.test"),
        make_page("farm.test", "spam.bad"),
        make_page("spam.bad"),
        make_page("library.good", "journal.test"),
        make_page("journal.test", "news.test"),
        make_page("news.test", "scam.bad"),
        make_page("scam.bad"),
    ]
    isolated_pages = [
        make_page(f"unlinked{i}.{tld}") for i in range(3000) for tld in ("bad", "good")
    ]

    def get_verdicts(rows):
        verdicts_df = classify_pages(
            make_df(spark, rows, PAGE_SCHEMA),
            [Rule("block", "bad"), Rule("allow", "good")],
        )
        return tuples_of(
            verdicts_df.filter("host NOT LIKE 'unlinked%'"),
            "host",
            "verdict",
            "trust",
            "distrust",
        )

    verdicts_with_isolated = get_verdicts(pages + isolated_pages)
    assert ("feeder.test", "block", 0, pytest.approx(0.7225)) in verdicts_with_isolated
    assert (
        "journal.test",
        "allow",
        pytest.approx(0.85),
        pytest.approx(0.7225),
    ) in verdicts_with_isolated
    assert verdicts_with_isolated == get_verdicts(pages)


def test_score_precision_adapts_to_distrust_threshold(spark):
    pages = [make_page(f"farm{i}.test", "spam.test") for i in range(1000)]
    pages += [
        make_page("spam.test"),
        make_page("relay.test", "farm0.test"),
        make_page("feeder.test", "relay.test"),
    ]
    verdicts_df = classify_pages(
        make_df(spark, pages, PAGE_SCHEMA),
        [Rule("block", "spam.test")],
        min_distrust=0.0005,
    )
    assert tuples_of(verdicts_df.filter("host = 'feeder.test'"), "verdict") == [
        ("block",)
    ]


@pytest.mark.parametrize("links_per_shard", [2, 50_000])
def test_scores_solve_personalized_pagerank_equations(spark, links_per_shard):
    rng = random.Random(0)
    links = [(rng.randrange(30), rng.choice([0, rng.randrange(30)])) for _ in range(90)]
    seeds = [
        ("0", "allow"),
        ("1", "allow"),
        ("2", "block"),
        ("2", "block"),
        (None, "block"),
    ]
    host_links = [(str(source), str(target)) for source, target in links] + [
        (None, "1")
    ]
    scores = compute_host_reputation(
        spark.createDataFrame(host_links, "a string, b string"),
        spark.createDataFrame(seeds, "host string, verdict string"),
        damping=0.3,
        tolerance=0.001,
        links_per_shard=links_per_shard,
    )
    actual = np.zeros((30, 2))
    for host, *host_scores in tuples_of(scores):
        actual[int(host)] = host_scores

    adjacency = np.zeros((30, 30))
    adjacency[tuple(zip(*links))] = 1
    np.fill_diagonal(adjacency, 0)
    for column, (edges, seed_nodes) in enumerate(
        [(adjacency, [0, 1]), (adjacency.T, [2])]
    ):
        transitions = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(30) - 0.3 * transitions.T,
            np.isin(np.arange(30), seed_nodes).astype(float),
        )
        assert actual[:, column] == pytest.approx(expected, abs=0.001)
