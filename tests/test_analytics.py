"""Tests for analytics queries on dense synthetic data with ties, boundary values, duplicates, nulls and blanks."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest

from payloom.analytics import queries, risk, standard, transfers, trends
from payloom.crosscheck import statement
from payloom.dashboard.queries import dashboard_cube
from payloom.plans.queries import dedupe_reloaded_events
from payloom.schema import PAYMENT_TYPES, SOURCE_SYSTEMS
from payloom.sources.tables import read_history
from tests.support import (
    add_rows,
    assert_same_table,
    at,
    event,
    run_sql,
    transfer,
    tuples_of,
)

# Time gaps at, just below and just above the thresholds that the queries use, in microseconds.
GAPS = [
    threshold * 10**6 + delta
    for threshold in (0, 120, 3600, 86_400)
    for delta in (-1, 0, 0, 1)
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng, rows = random.Random(11), []
    for _ in range(4000):
        product_index = rng.choice([0, 0, 1, 2])
        is_hot_key = rng.random() < 0.9
        timestamp = at(
            days=rng.choice([-60, -28, 0, 3, 31, 92]), microseconds=rng.choice(GAPS)
        )
        rows.append(
            event(
                source_system=SOURCE_SYSTEMS[product_index],
                payment_type=PAYMENT_TYPES[product_index],
                source_event_id=rng.choice(["", *[f"P{rng.randrange(2500)}"] * 20]),
                customer_id=(
                    rng.choice(["big", "big", "Big", ""])
                    if is_hot_key
                    else f"c{rng.randrange(90)}"
                ),
                counterparty_id=rng.choice(
                    [None, "", "big", "é", "é", f"c{rng.randrange(90)}"]
                ),
                counterparty_name=rng.choice([None, None, "", "Shop", "\uffff", "🎁"]),
                amount=rng.choice([0, 10, 10, 10, "4999.9999", 5000]),
                currency=rng.choice(["SAR", "SAR", "ÅÉÖ"]),
                status=rng.choice(["completed", "completed", "failed", "pending"]),
                metadata__account_number=rng.choice([None, "", "1", "2", "3"]),
                event_timestamp=timestamp,
                loaded_at=at(days=rng.choice([94, 95])),
            )
        )
    base_dir = tmp_path_factory.mktemp("dense")
    for batch in (rows[:2500], rows[2000:]):
        add_rows(base_dir, "payment_events", batch)
    return add_rows(
        base_dir,
        "legacy_events",
        [event(customer_id="c1", event_timestamp=at(days=-400))],
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_counterparties",
        "cross_product_customers",
        "daily_volume_trend",
        "failure_rate_spikes",
        "monthly_counterparty_ranking",
        "customer_360",
        "product_adoption_paths",
        "monthly_cohort_retention",
        "recurring_bills",
        "stale_pending_payments",
        "transfer_net_flows",
        "trace_transferred_funds",
    ],
)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(statement(f"analytics/{name}"), data_dir)
    assert expected.num_rows > 0
    assert_same_table(getattr(queries, name)(spark, data_dir), expected)


@pytest.mark.parametrize("crowded_rows", [10**6, 4], ids=["plain", "sliced"])
@pytest.mark.parametrize(
    "name", ["failed_payment_retries", "duplicate_charges", "customer_velocity"]
)
def test_risk_query_matches_reference_sql_with_and_without_skew_handling(
    spark, configure, data_dir, name, crowded_rows
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "23",
        }
    )
    expected = run_sql(statement(f"analytics/{name}"), data_dir)
    assert expected.num_rows > 10
    assert_same_table(
        getattr(risk, name)(read_history(spark, data_dir), crowded_rows=crowded_rows),
        expected,
    )


def test_cube_and_deduplication_match_reference_sql(spark, data_dir):
    assert_same_table(
        dashboard_cube(spark, data_dir),
        run_sql(statement("dashboard/dashboard_cube"), data_dir),
    )
    deduplicated_df = dedupe_reloaded_events(spark, data_dir)
    assert_same_table(
        deduplicated_df, run_sql(statement("plans/dedupe_reloaded_events"), data_dir)
    )


def test_ranking_is_exact_beyond_double_precision(table):
    amounts = {"a": "99999999999999.9998", "b": "99999999999999.9999"}
    events = table(
        "payment_events",
        [
            event(counterparty_name=name, amount=amount)
            for name, amount in amounts.items()
        ],
    )
    assert tuples_of(standard.top_counterparties(events, count=1), "counterparty") == [
        ("b",)
    ]


def test_failure_rate_at_exactly_twice_baseline_is_spike(table):
    def make_daily_events(day_offset, failed, total):
        statuses = ["failed"] * failed + ["pending"] * (total - failed)
        return [
            event(event_timestamp=at(days=day_offset), status=status)
            for status in statuses
        ]

    spikes = trends.failure_rate_spikes(
        table(
            "payment_events",
            make_daily_events(0, 3, 20)
            + make_daily_events(7, 3, 10)
            + make_daily_events(15, 9, 9),
        )
    )
    assert [
        row[1:] for row in tuples_of(spikes, "event_date", "baseline_rate", "is_spike")
    ] == [
        (None, False),
        (0.15, True),
        (None, False),
    ]


def test_trace_funds_requires_strictly_later_transfers_and_stops_after_six_hops(table):
    chain = [
        transfer(f"n{hop}", f"n{hop + 1}", event_timestamp=at(hours=hop))
        for hop in range(1, 8)
    ]
    rows = [
        transfer("origin", "n1", amount=5000),
        transfer("origin", "n3", amount=9000, event_timestamp=at(days=9)),
        transfer("origin", "too small", amount=Decimal(5000) - Decimal("0.0001")),
        transfer("origin", "foreign", amount=9000, currency="USD"),
        transfer("n1", "same instant"),
        transfer("n1", "earlier", event_timestamp=at() - timedelta(seconds=1)),
    ]
    reached_accounts = tuples_of(
        transfers.trace_funds(table("payment_events", rows + chain))
    )
    assert reached_accounts == [
        (f"n{hop}", 1 if hop == 3 else hop, at(hours=hop - 1)) for hop in range(1, 7)
    ]


def test_graph_includes_only_completed_transfers_between_distinct_non_empty_account_ids(
    table,
):
    valid_transfers = [
        transfer("b", "a"),
        transfer("c", "a"),
        transfer("c", "a"),
        transfer("🎁", "\uffff"),
    ]
    excluded_events = [
        transfer("a", "🎁", status="failed"),
        transfer("z", "z"),
        transfer("a", ""),
        transfer("a", None),
        event(),
    ]
    events = table("payment_events", valid_transfers + excluded_events)
    assert tuples_of(transfers.find_account_components(events)) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("\uffff", "\uffff", 2),
        ("🎁", "\uffff", 2),
    ]
    ranks = tuples_of(transfers.compute_account_pagerank(events, iterations=2))
    assert [row[2:] for row in ranks] == [(2, 0), (0, 1), (0, 1), (1, 0), (0, 1)]
    assert sum(row[1] for row in ranks) == pytest.approx(1)
