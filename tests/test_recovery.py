"""Tests that long-running jobs recover from worker loss and clean up unreferenced intermediate tables."""

import pytest

from payloom import workspace
from payloom.analytics import transfers
from payloom.models import queries as models
from payloom.sources.tables import read_history
from tests.lost_workers import losing_workers
from tests.support import assert_same_rows, sample_data, tuples_of


def traced_funds(spark, data_dir):
    return transfers.trace_funds(
        read_history(spark, data_dir), min_amount=0, max_hops=2
    )


@pytest.mark.parametrize(
    ("job", "kept"),
    [
        (models.score_unusual_payments, ["positions"]),
        (models.predict_merchant_category, ["guesses", "known-names"]),
        (models.predict_payment_failure, ["output"]),
        (traced_funds, ["hop", "hop"]),
    ],
)
def test_only_intermediate_tables_read_by_result_are_retained(
    spark, tmp_path, monkeypatch, job, kept
):
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(tmp_path))
    result = job(spark, sample_data("sf0.001"))
    assert (
        sorted(
            folder.name.removeprefix("payloom-").rpartition("-")[0]
            for folder in tmp_path.iterdir()
        )
        == kept
    )
    assert tuples_of(result)


def test_account_components_are_unchanged_after_worker_loss(spark):
    events = read_history(spark, sample_data("sf0.001"))
    expected = tuples_of(transfers.find_account_components(events))
    with losing_workers(spark):
        assert_same_rows(tuples_of(transfers.find_account_components(events)), expected)
