"""Tests that every query handles empty input tables."""

import pytest

from payloom.catalog import get_all_queries
from payloom.sources.tables import SCHEMAS
from tests.support import add_rows

EMPTY_INPUT_ROW_COUNTS = {
    "run_stats": 4,
    "dashboard_refresh": 6,
    "publish_dashboards": 6,
    "evolve_event_table": 4,
    "kpi_summary": 1,
    "facet_bounds": 1,
    "feed_column_profile": 29,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        add_rows(base_dir, table_name, [])
    return str(base_dir)


@pytest.mark.parametrize("name", get_all_queries())
def test_query_on_empty_tables(spark, data_dir, name):
    assert len(
        get_all_queries()[name](spark, data_dir).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
