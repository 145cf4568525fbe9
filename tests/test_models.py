"""Tests for model accuracy on held-out events, data leakage and edge-case inputs."""

import math
import random
from collections import ChainMap
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from payloom.errors import NotStoredError
from payloom.functions.times import utc_day_start
from payloom.models import (
    failure,
    forecast,
    merchant_category,
    propensity,
    queries,
    segments,
    unusual,
)
from payloom.models.scorecard import Scorecard, sigmoid
from payloom.sources.tables import read_history
from tests.support import add_rows, at, event, rows_of, sample_data, transfer, tuples_of


def area_under_curve(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_scorecard_recovers_rates_from_heavily_duplicated_examples(spark):
    examples = spark.range(3_000_000).selectExpr(
        "id % 3 as kind", "id div 3 % 100 < 2 + 20 * (id % 3) as outcome"
    )
    features = {"kind": F.col("kind"), "same_again": F.col("kind")}
    scorecard = Scorecard.fit(examples, features, F.col("outcome"))
    predictions = (
        spark.range(3).toDF("kind").select(sigmoid(scorecard.log_odds(features)))
    )
    assert [probability for (probability,) in predictions.collect()] == pytest.approx(
        [0.02, 0.22, 0.42], abs=0.002
    )


def test_rarest_level_of_high_cardinality_feature_gets_its_own_weight(spark):
    examples = spark.range(1500 * 60 + 50).selectExpr(
        "id div 60 as kind", "id % 10 = 0 or id div 60 = 1500 as outcome"
    )
    features = {"kind": F.col("kind")}
    scorecard = Scorecard.fit(examples, features, F.col("outcome"))
    predictions = (
        spark.range(1499, 1502)
        .toDF("kind")
        .select(sigmoid(scorecard.log_odds(features)))
    )
    common, rarest, unseen = (probability for (probability,) in predictions.collect())
    assert rarest > 0.4 and [common, unseen] == pytest.approx([0.1, 0.1], abs=0.01)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_failure_model_meets_auc_and_calibration_thresholds(spark, scale):
    scored = queries.predict_payment_failure(spark, sample_data(scale)).toPandas()
    assert scored.event_id.is_unique and scored.failure_probability.between(0, 1).all()
    assert area_under_curve(scored.failed, scored.failure_probability) >= 0.65
    assert abs(scored.failure_probability.mean() - scored.failed.mean()) <= 0.04


def test_holdout_labels_do_not_leak_into_failure_model(spark, tmp_path):
    training = [
        event(status="failed" if n % 3 else "completed", amount=n) for n in range(30)
    ]

    def predict_probabilities(status):
        holdout = [
            event(
                event_id=f"later-{n}",
                status=status,
                event_timestamp=at(days=92, hours=n),
            )
            for n in range(9)
        ]
        data_dir = add_rows(tmp_path / status, "payment_events", training + holdout)
        return dict(
            tuples_of(
                queries.predict_payment_failure(spark, data_dir),
                "event_id",
                "failure_probability",
            )
        )

    assert predict_probabilities("failed") == pytest.approx(
        predict_probabilities("completed")
    )


@pytest.mark.parametrize(
    "statuses", [[], ["completed"], ["completed", "failed", "failed"]]
)
def test_saved_failure_model_scores_null_and_unseen_values(
    spark, table, tmp_path, statuses
):
    with pytest.raises(NotStoredError):
        failure.FailureModel.load(spark, str(tmp_path))
    history = table("payment_events", [event(status=status) for status in statuses])
    failure.train(failure.get_terminal_events(history), str(tmp_path))
    new_events = [
        event(),
        event(
            customer_id="new",
            currency="ZZZ",
            payment_method="a=b",
            amount="99999999999999",
        ),
    ]
    scored = failure.FailureModel.load(spark, str(tmp_path)).score(
        table("payment_events", new_events)
    )
    assert [
        0 < probability < 1
        for (probability,) in tuples_of(scored, "failure_probability")
    ] == [True, True]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_mean_baseline(spark, scale):
    result = queries.forecast_daily_volume(spark, sample_data(scale)).toPandas()
    assert len(result) == 3 * 14
    errors = (
        result[["forecast_count", "baseline_count"]]
        .sub(result.actual_count, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_count <= 0.9 * errors.baseline_count


def test_forecast_learns_weekly_seasonality_from_training_period_only(table):
    weekly = [
        event(event_timestamp=at(days=day)) for day in range(3, 28, 7) for _ in range(7)
    ]
    holdout = [event(event_timestamp=at(days=28))] * 50 + [
        transfer("a", "b", event_timestamp=at(days=29))
    ]
    first_day_event = event(payment_type="bill_payment")
    events = table("payment_events", [first_day_event, *weekly, *holdout])
    rows = tuples_of(
        forecast.forecast_daily_counts(events, date(2025, 3, 28), days_ahead=7)
    )
    assert {row[0] for row in rows} == {"bill_payment", "card_transaction"}
    assert all(math.isfinite(row[4]) and row[4] >= 0 for row in rows)
    assert [row[2:4] for row in rows[7:]] == [(50, 1.0)] + [(0, 1.0)] * 6
    assert [row[4] for row in rows[7:]] == pytest.approx([0, 0, 0, 7, 0, 0, 0])


def test_old_observations_still_affect_forecast(table):
    def forecast_next_day(extra_events):
        events = table(
            "payment_events",
            [event(event_timestamp=at(days=day)) for day in range(140)] + extra_events,
        )
        return tuples_of(
            forecast.forecast_daily_counts(events, at(days=139).date(), 1),
            "forecast_count",
        )[0][0]

    assert (
        forecast_next_day([]) == pytest.approx(1)
        and forecast_next_day([event(), event()]) > 1.005
    )


def test_forecast_from_a_single_day(table):
    result = forecast.forecast_daily_counts(
        table("payment_events", [event(), event()]), date(2025, 3, 1), 2
    )
    assert tuples_of(result, "forecast_count") == [(2.0,), (2.0,)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, scale):
    result = queries.segment_customers(spark, sample_data(scale)).toPandas()
    features = result.filter(like="share").assign(
        count=np.log(result.txn_count), amount=np.log1p(result.avg_amount)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(result.segment).transform("mean")
    assert set(result.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.55 * (features**2).sum().sum()


def test_customers_with_identical_features_share_a_segment(table):
    rows = [
        event(customer_id=name, amount=amount) for name in "abc" for amount in (1, 4)
    ]
    rows += [
        transfer("d", "a", currency="USD"),
        event(customer_id="d"),
        event(customer_id=""),
        event(status="failed"),
    ]
    result = tuples_of(segments.segment_customers(table("payment_events", rows)))
    expected_features = [(name, 2, 2.5, 1, 0, 0, 0) for name in "abc"] + [
        ("d", 2, 10, 0.5, 0.5, 0, 0.5)
    ]
    assert [row[:-1] for row in result] == expected_features
    assert result[0][-1] == result[1][-1] == result[2][-1] != result[3][-1]


def test_propensity_ranks_adopters_without_label_leakage(spark):
    history = read_history(spark, sample_data("sf0.1"))
    scored = queries.next_product_propensity(spark, sample_data("sf0.1")).toPandas()
    assert area_under_curve(scored.adopted, scored.propensity) >= 0.57

    pre_cutoff_events = history.where(
        F.col("event_timestamp") < utc_day_start(queries.DEFAULT_CUTOFF)
    )
    pre_cutoff_scored = propensity.next_product_propensity(
        pre_cutoff_events, queries.DEFAULT_CUTOFF
    ).toPandas()
    joined = scored.merge(
        pre_cutoff_scored, on=["customer_id", "payment_type"], how="outer"
    )
    assert np.allclose(joined.propensity_x, joined.propensity_y)


def test_propensity_candidates_are_unused_products_of_existing_customers(table):
    rows = [
        event(event_timestamp=at(microseconds=-1)),
        transfer("ann", "bo", event_timestamp=at(days=-5), status="failed"),
        transfer("ann", "bo", event_timestamp=at()),
        event(payment_type="bill_payment", event_timestamp=at(days=30)),
        event(customer_id="newcomer"),
    ]
    candidates = propensity.openings(
        table("payment_events", rows), date(2025, 3, 1), period_days=30
    )
    assert tuples_of(candidates, "customer_id", "payment_type", "adopted") == [
        ("ann", "bill_payment", False),
        ("ann", "transfer", True),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_merchant_category_predictions_meet_accuracy_threshold(spark, scale):
    result = queries.predict_merchant_category(spark, sample_data(scale)).toPandas()
    labeled = result.dropna(subset="mcc_code")
    assert (
        result.event_id.is_unique
        and result.predicted_mcc.notna().all()
        and len(labeled) < len(result)
    )
    assert (labeled.mcc_code == labeled.predicted_mcc).mean() >= 0.9


def test_categories_for_known_misspelled_and_unknown_names(table):
    def make_merchant_events(pairs):
        rows = [
            event(counterparty_name=name, metadata__mcc_code=code)
            for name, code in pairs
        ]
        return merchant_category.get_card_events_with_merchant(
            table("payment_events", rows)
        )

    examples = make_merchant_events(
        [
            ("Elm Bakery", "1"),
            ("Oak Bakery", "1"),
            ("Ash Bakery", "2"),
            ("Große Taxis", "3"),
        ]
    )
    expected = {
        "ASH  BAKERY": "2",
        "Fir Bakrey Bakery": "1",
        "GROSSE TAXIS": "3",
        "Night taxi": "3",
    }
    expected |= dict.fromkeys(["??", " "], "1")
    targets = make_merchant_events((name, "9") for name in expected)
    predictions = merchant_category.predict_categories(examples, targets)
    assert (
        dict(tuples_of(predictions, "counterparty_name", "predicted_mcc")) == expected
    )
    assert set(
        tuples_of(
            merchant_category.predict_categories(make_merchant_events([]), targets),
            "predicted_mcc",
        )
    ) == {(None,)}


def test_injected_anomalies_rank_first_with_correct_reasons(table):
    rng = random.Random(1)

    def make_event(customer, day, **overrides):
        defaults = {
            "amount": rng.randint(20, 40),
            "event_timestamp": at(days=day, hours=13),
        }
        return event(customer_id=customer, **defaults | overrides)

    # These values are anomalous for the first four customers but normal for the fifth.
    anomalies = {
        "amount": {"amount": 9000},
        "time": {"event_timestamp": at(hours=2)},
        "currency": {"currency": "JPY"},
        "counterparty": {"counterparty_name": "Elsewhere"},
    }
    rows = [make_event(customer, day) for customer in anomalies for day in range(80)]
    rows += [
        make_event("traveller", 0, **ChainMap(*anomalies.values())) for _ in range(80)
    ]
    rows += [
        make_event("explorer", day, counterparty_name=f"Shop {day}")
        for day in range(80)
    ]
    injected = [
        make_event(reason, 90, event_id=reason, **overrides)
        for reason, overrides in anomalies.items()
    ]
    rows += injected + [make_event("newcomer", 0, counterparty_name=None)]

    scored = rows_of(
        unusual.score_payments(
            table("payment_events", rows + injected * 30), review_from=4
        )
    )
    scored.sort(key=lambda row: row["review_rank"])
    assert [row["review_rank"] for row in scored] == list(range(1, len(rows) + 1))
    assert {row["event_id"]: row["main_reason"] for row in scored[:4]} == {
        reason: reason for reason in anomalies
    }
    assert [row["needs_review"] for row in scored[:5]] == [True] * 4 + [False]


def test_default_review_threshold_flags_one_severe_or_multiple_mild_anomalies(table):
    rows = [
        event(customer_id=name, event_timestamp=at(days=day, hours=13))
        for name in "abc"
        for day in range(80)
    ]
    rows += [
        event(
            event_id="gross", customer_id="a", amount=9000, event_timestamp=at(hours=13)
        ),
        event(event_id="mild", customer_id="b", event_timestamp=at(hours=2)),
        event(
            event_id="several",
            customer_id="c",
            event_timestamp=at(hours=2),
            counterparty_name="Elsewhere",
        ),
    ]
    flagged = unusual.score_payments(table("payment_events", rows)).where(
        "needs_review"
    )
    assert tuples_of(flagged, "event_id") == [("gross",), ("several",)]
