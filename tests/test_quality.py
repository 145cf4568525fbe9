"""Tests for the data quality reports on small synthetic inputs."""

from datetime import date

from payloom.ingest import feeds
from payloom.quality import history, monitors
from payloom.sources.feeds import BILLS, CARDS, TRANSFERS
from tests.support import at, bill_line, card_line, event, transfer_line, tuples_of


def test_column_profile_uses_code_points_for_length_and_tie_breaking(table):
    names = ["🎁🎁🎁", "🎁🎁🎁", "\uffff ", "\uffff ", " ", "\t", "", None]
    lines = table(
        "card_feed", [card_line(merchant_name=name, mcc_code=None) for name in names]
    )
    profile = {
        row[1]: row[2:] for row in tuples_of(monitors.column_profile({CARDS: lines}))
    }
    assert profile["merchant_name"] == (8, 2, 3, 4, 3, "\uffff ", 2)
    assert profile["mcc_code"] == (8, 8, 0, 0, 0, None, 0)


def test_delays_are_rounded_down_and_may_be_negative(table):
    arrivals = [
        at(hours=8, minutes=30, seconds=delay)
        for delay in (-0.5, 86_400.9, 86_401, 10**9)
    ]
    lines = table("card_feed", [card_line(landed_at=arrival) for arrival in arrivals])
    report = tuples_of(
        monitors.lateness(feeds.get_valid_events(feeds.align_feed(lines, CARDS)))
    )
    assert [row[2:] for row in report] == [
        (1, 0, -1, -1, -1),
        (2, 1, 86_400, 86_401, 86_401),
        (1, 1, *[10**9] * 3),
    ]


def test_delivery_gaps_include_ongoing_outages(table):
    lines = {
        CARDS: [card_line(landed_at=at(hours=hour)) for hour in (0.9, 1, 4.5, 5)],
        TRANSFERS: [transfer_line(landed_at=at(hours=2))],
        BILLS: [bill_line(landed_at=at(hours=5.9))],
    }
    assert tuples_of(
        monitors.delivery_gaps(
            feeds.union_feeds(lambda feed: table(feed.table, lines[feed]))
        )
    ) == [
        ("bill_payments", at(), at(hours=5), 5, False),
        ("cards", at(hours=2), at(hours=4), 2, False),
        ("transfers", at(), at(hours=2), 2, False),
        ("transfers", at(hours=3), at(hours=6), 3, True),
    ]


def test_feed_without_deliveries_has_gap_for_entire_period(table):
    lines = feeds.align_feed(
        table(CARDS.table, [card_line(landed_at=at(hours=hour)) for hour in range(6)]),
        CARDS,
    )
    gaps = tuples_of(monitors.delivery_gaps(lines))
    assert gaps == [
        (name, at(), at(hours=6), 6, True) for name in ("bill_payments", "transfers")
    ]


def test_load_audit_distinguishes_new_payments_from_retries_and_updates(table):
    original = event(source_event_id="a")
    blank_id_event = event(source_event_id="")
    rows = [
        original,
        original,
        event(source_event_id="a"),
        blank_id_event,
        blank_id_event,
        event(source_event_id=""),
    ]
    rows.append(event(source_event_id="a", loaded_at=at(days=2)))
    assert tuples_of(history.load_audit(table("payment_events", rows))) == [
        (date(2025, 3, 2), "cards", 6, 3, 0, 3, 0),
        (date(2025, 3, 3), "cards", 1, 0, 1, 0, 1),
    ]


def test_customer_id_variants_map_to_most_frequent_variant(table):
    ids = ["c-1", "c-1", "C-1", " C-1 ", "C-2", "", " "]
    variants = history.customer_id_variants(
        table("payment_events", [event(customer_id=raw_id) for raw_id in ids])
    )
    assert tuples_of(variants) == [(" C-1 ", 1, "c-1", 4), ("C-1", 1, "c-1", 4)]
