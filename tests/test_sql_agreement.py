"""Tests comparing every query expressible in SQL with its reference SQL run in DuckDB."""

import os
import re
from importlib.resources import files
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from payloom.catalog import PACKAGES, get_package_queries
from payloom.crosscheck import statement
from payloom.dashboard.queries import adhoc_sql
from payloom.ingest import feeds, messages
from payloom.ingest.landed_files import extract_aligned_lines, inspect_headers
from payloom.ingest.queries import feed_dead_letters
from payloom.plans.queries import load_all_channels, load_versioned_records
from payloom.sources.tables import read_table
from tests.support import (
    assert_same_table,
    physical_plan,
    run_sql,
    sample_data,
    tuples_of,
)

SORTED_RESULTS = {
    "daily_volume",
    "failure_rate_by_source",
    "top_counterparties",
    "currency_breakdown",
    "cross_product_customers",
    "top_cross_product_customers",
    "volume_by_type",
    "daily_txn_count",
    "status_distribution",
    "filtered_failure_rate",
    "explore_events",
}


def queries_with_reference_sql():
    for package in PACKAGES:
        for name, query in get_package_queries(package).items():
            if (files(f"payloom.{package}") / "sql" / f"{name}.sql").is_file():
                yield pytest.param(query, f"{package}/{name}", id=name)


@pytest.fixture(scope="module")
def data_dir():
    """Return the directory of the available sample dataset with the most nulls and duplicates."""
    return next(
        path for path in map(sample_data, ("odd", "sf0.01")) if os.path.isdir(path)
    )


@pytest.mark.parametrize(("query", "name"), list(queries_with_reference_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, name):
    expected = run_sql(statement(name), data_dir)
    assert expected.num_rows > 0
    result_df = query(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result_df)
    )
    assert_same_table(result_df, expected, ordered=query.__name__ in SORTED_RESULTS)


def test_default_adhoc_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(statement("dashboard/mean_amount_by_type"), data_dir)
    assert_same_table(adhoc_sql(spark, data_dir), expected, ordered=True)


def test_dead_letters_match_reference_sql_ignoring_record_column(spark, data_dir):
    expected = run_sql(statement("ingest/rejected_lines"), data_dir)
    assert_same_table(feed_dead_letters(spark, data_dir).drop("record"), expected)


def test_loaded_records_match_reference_sql_ignoring_generated_ids(spark, data_dir):
    expected = run_sql(statement("plans/loaded_records"), data_dir)
    missing_id_keys = expected.filter(expected["event_id"].is_null())[
        "record_id"
    ].to_pylist()
    is_generated_id = F.col("record_id").isin(missing_id_keys) & F.col(
        "event_id"
    ).rlike(r"^\w{8}(-\w{4}){3}-\w{12}$")
    loaded_df = load_versioned_records(spark, data_dir)
    assert missing_id_keys and loaded_df.filter(is_generated_id).count() == len(
        missing_id_keys
    )
    assert_same_table(
        loaded_df.withColumn("event_id", F.when(~is_generated_id, F.col("event_id"))),
        expected,
    )


def test_load_all_channels_counts_match_individual_jobs(spark, data_dir):
    def count_rows(from_clause):
        return tuples_of(run_sql(f"SELECT count(*) FROM {from_clause}", data_dir))[0][0]

    reload_predicate = "event_timestamp::DATE BETWEEN '2025-07-01' AND '2025-07-03'"
    messages_df = read_table(spark, data_dir, "event_messages").distinct()
    file_lines_df = extract_aligned_lines(
        inspect_headers(read_table(spark, data_dir, "feed_files"))
    )
    count_deltas = [
        count_rows("payment_events"),
        count_rows(f"({statement('ingest/valid_lines')})"),
        -count_rows(f"payment_events WHERE {reload_predicate}"),
        count_rows(f"({statement('plans/replay_dead_letters')}) WHERE recovered"),
        feeds.get_valid_events(file_lines_df).count(),
        count_rows(f"({statement('plans/loaded_records')})"),
        messages.validate_messages(messages_df).filter("error_codes = ''").count(),
    ]
    step_totals = tuples_of(
        load_all_channels(spark, data_dir)
        .groupBy("step")
        .sum("event_count", "metadata_values")
    )
    assert [event_count for _, event_count, _ in step_totals] == list(
        accumulate(count_deltas)
    )
    evolved_value_count = sum(
        run_sql(statement("plans/evolve_event_table"), data_dir)[
            "filled_count"
        ].to_pylist()
    )
    assert (
        step_totals[5][2] - step_totals[4][2] == evolved_value_count - step_totals[0][2]
    )
