"""Tests for dashboard filters, panels, saved filters and the SQL console."""

from datetime import date
from decimal import Decimal

import pytest

from payloom.crosscheck import statement
from payloom.dashboard import explorer, panels, queries, saved_filters
from payloom.dashboard.filters import EventFilter
from payloom.errors import NotStoredError
from payloom.sources.tables import read_history, read_table
from tests.support import (
    add_rows,
    assert_same_table,
    at,
    event,
    rows_of,
    run_sql,
    sample_data,
    tuples_of,
)


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (EventFilter(), "abc"),
        (EventFilter(statuses=[]), ""),
        (EventFilter(currencies=["usd", "SAR", "SAR", "') OR ('1'='1"]), "ab"),
        (EventFilter(date_from=date(2025, 3, 1)), "ab"),
        (EventFilter(date_to=date(2025, 3, 1)), "ab"),
        (EventFilter(date_from=date(2025, 3, 2), date_to=date.max), "c"),
        (EventFilter(date_from=date(2025, 3, 2), date_to=date(2025, 3, 1)), ""),
        (EventFilter(amount_max=Decimal(0)), "a"),
        (EventFilter(amount_min=Decimal("5.0001"), amount_max=Decimal("5.0001")), "c"),
    ],
)
def test_event_filter_selects_matching_rows(table, selection, expected):
    rows = [
        event(event_id="a", amount=0),
        event(event_id="b", amount=5, event_timestamp=at(days=1, microseconds=-1)),
        event(
            event_id="c", amount="5.0001", event_timestamp=at(days=1), currency="USD"
        ),
    ]
    events = table("payment_events", rows)
    for df in (events, explorer.build_serving_view(events)):
        assert (
            "".join(
                event_id for (event_id,) in tuples_of(selection.apply(df), "event_id")
            )
            == expected
        )


def test_failure_rate_rounds_half_to_even(table):
    events = table(
        "payment_events", [event(status="failed")] + [event() for _ in range(15)]
    )
    assert tuples_of(panels.failure_rate(panels.summarize_activity(events))) == [
        ("cards", 6.2)
    ]


def test_refresh_returns_kpis_when_no_events_match(table):
    kpis = tuples_of(
        panels.refresh(table("payment_events", [event()]), EventFilter(statuses=[]))
    )
    zero_kpis = [
        ("kpi", label, 0.0)
        for label in ("completed", "events", "failed", "pending", "volume")
    ]
    assert kpis == sorted([*zero_kpis, ("kpi", "unfiltered_events", 1.0)])


def test_missing_snapshot_raises_not_stored_error(spark, tmp_path):
    with pytest.raises(NotStoredError, match="Run a load first"):
        queries.dashboard_refresh(spark, str(tmp_path))


def test_saved_filters_match_ad_hoc_filters(spark):
    data_dir = sample_data("sf0.01")
    counts_by_filter = dict(
        tuples_of(
            queries.saved_filter_kpis(spark, data_dir), "filter_id", "event_count"
        )
    )
    for filter_row in rows_of(read_table(spark, data_dir, "saved_filters")):
        expected = counts_by_filter[filter_row.pop("filter_id")]
        assert (
            EventFilter(**filter_row).apply(read_history(spark, data_dir)).count()
            == expected
        )


@pytest.mark.parametrize(
    "count", [0, 20, 400], ids=["no bounds", "few bounds", "many bounds"]
)
def test_saved_filters_match_reference_sql_at_boundary_values(spark, tmp_path, count):
    range_filters = [
        {
            "filter_id": n,
            "amount_min": Decimal(n - 3) / 2,
            "amount_max": Decimal(n % 50),
        }
        for n in range(count)
    ]
    list_filters = [
        {"filter_id": -1, "currencies": [None]},
        {"filter_id": -2, "currencies": ["SAR", None, "SAR"]},
    ]
    add_rows(tmp_path, "saved_filters", range_filters + list_filters)
    data_dir = add_rows(
        tmp_path, "payment_events", [event(amount=Decimal(n) / 4) for n in range(200)]
    )
    expected = run_sql(statement("dashboard/saved_filter_kpis"), data_dir)
    assert_same_table(queries.saved_filter_kpis(spark, data_dir), expected)


@pytest.mark.parametrize("bounds", [256, 257])
def test_amounts_are_bucketed_for_any_number_of_bounds(table, bounds):
    filters = table(
        "saved_filters",
        [{"filter_id": n, "amount_min": Decimal(n)} for n in range(bounds)],
    )
    events = table(
        "payment_events", [event(amount=Decimal(n) / 100) for n in range(300)]
    )
    assert saved_filters.aggregate_to_cells(events, filters).count() == 3


def test_published_previews_contain_selected_columns(spark, tmp_path):
    add_rows(tmp_path, "saved_filters", [{"filter_id": 1, "amount_min": Decimal(5)}])
    add_rows(
        tmp_path,
        "payment_events",
        [event(amount=1), event(amount=5, event_timestamp=at(days=1))],
    )
    queries.publish_dashboards(
        spark, str(tmp_path), str(tmp_path / "out"), columns=["amount"]
    )
    preview = spark.read.parquet(str(tmp_path / "out" / "dashboards" / "preview"))
    assert tuples_of(preview) == [("1", 1, 5), ("all", 1, 1), ("all", 2, 5)]


def test_preview_returns_selected_columns(table):
    events = table(
        "payment_events",
        [event(event_timestamp=at(days=-day), amount=day) for day in range(5)],
    )
    assert explorer.preview(events, ["amt", "event_date"], count=2).collect() == [
        (4.0, date(2025, 2, 25)),
        (3.0, date(2025, 2, 26)),
    ]


def test_sql_console_reports_errors_and_remains_usable(table):
    console = explorer.SqlConsole(
        table("payment_events", [event(amount="1.005"), event(amount="1.005")]),
        view="mine",
    )
    assert "PARSE_SYNTAX_ERROR" in console.show("SELEC 1").error
    assert "no_such_column" in console.show("SELECT no_such_column FROM mine").error
    assert (
        "CAST_INVALID_INPUT"
        in console.show("SELECT CAST(currency AS INT) FROM mine").error
    )
    page = console.show("SELECT '{braces}' AS text FROM mine", page_size=1)
    assert page == explorer.ResultPage(["text"], [("{braces}",)], has_more=True)
    assert console.show().rows == [("card_transaction", 2, 1.01)]
