"""Compare approximate aggregations with exact results on synthetic data large enough to make the sketches lossy."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from payloom.analytics import estimates
from payloom.functions.times import utc_date
from payloom.workspace import materialize
from tests.support import assert_same_table, tuples_of


@pytest.fixture(scope="module")
def events(spark):
    synthetic_df = spark.range(400_000, numPartitions=6).selectExpr(
        "string(id) as event_id",
        "array('card_transaction', 'transfer', 'bill_payment')[int(pmod(hash(id, 1), 3))] as payment_type",
        "'cards' as source_system",
        "if(id % 1000 = 0, '', string(pmod(hash(id, 2), 150000))) as customer_id",
        "string(int(pow(30000, pmod(hash(id, 3), 100000) / 100000))) as counterparty_name",
        "string(null) as counterparty_id",
        "cast(pow(pmod(hash(id, 4), 1000) / 7, 2) as decimal(18,4)) as amount",
        "if(id % 9001 = 0, 'ZZZ', 'SAR') as currency",
        "if(id % 10 = 1, 'failed', 'completed') as status",
        "timestamp_seconds(1740787200 + id * 8 + if(id > 100000, 86400 * 3, 0)) as event_timestamp",
    )
    return materialize(synthetic_df, "events")


@pytest.fixture(scope="module")
def exact(events):
    dated_df = events.withColumns(
        {"day": utc_date("event_timestamp"), "amount": F.col("amount").cast("double")}
    )
    return dated_df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def active(exact):
    return exact[(exact.status == "completed") & (exact.customer_id != "")]


def test_active_customers(events, active):
    sketches = materialize(estimates.build_daily_customer_sketches(events), "sketches")
    daily_ids = {
        key: list(ids)
        for key, ids in active.groupby(["payment_type", "day"]).customer_id
    }
    daily_ids |= {
        ("all", day): list(ids) for day, ids in active.groupby("day").customer_id
    }
    result = tuples_of(estimates.active_customers(sketches))
    assert [row[:3] for row in result] == sorted(
        (*key, len(ids)) for key, ids in daily_ids.items()
    )
    for product, day, _, *counts in result:
        for window, estimate in zip((1, 7, 30), counts):
            expected = len(
                set().union(
                    *(
                        daily_ids.get((product, day - timedelta(lag)), [])
                        for lag in range(window)
                    )
                )
            )
            assert abs(estimate - expected) <= max(2, 0.05 * expected)

    range_counts = dict(
        tuples_of(
            estimates.estimate_active_customers(
                sketches, date(2025, 1, 1), date(2025, 12, 31)
            )
        )
    )
    assert range_counts["all"] == pytest.approx(active.customer_id.nunique(), rel=0.05)
    replayed_sketches = estimates.build_daily_customer_sketches(
        events.union(events).repartition(5)
    )
    assert [
        row[3:] for row in tuples_of(estimates.active_customers(replayed_sketches))
    ] == [row[3:] for row in result]


def test_product_overlap(events, active):
    months = active.day.map(lambda day: day.replace(day=1))
    users = {
        key: set(ids)
        for key, ids in active.groupby([months, "payment_type"]).customer_id
    }
    result = tuples_of(estimates.estimate_product_overlap(events))
    assert len(result) == 6
    for month, left, right, union_count, overlap_count in result:
        union = users[month, left] | users[month, right]
        overlap = users[month, left] & users[month, right]
        assert left < right and 0 <= overlap_count <= union_count
        assert max(
            abs(union_count - len(union)), abs(overlap_count - len(overlap))
        ) <= 0.05 * len(union)
    assert (
        tuples_of(
            estimates.estimate_product_overlap(events.union(events).repartition(5))
        )
        == result
    )


def test_amount_quantiles(events, exact):
    groups = {
        key: sorted(amounts)
        for key, amounts in exact.groupby(["payment_type", "currency"]).amount
    }
    result = tuples_of(estimates.estimate_amount_quantiles(events))
    assert [row[:3] for row in result] == sorted(
        (*key, len(amounts)) for key, amounts in groups.items()
    )
    for product, currency, count, *quantiles in result:
        amounts, tolerance = groups[product, currency], count / 1000 + 1
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, quantile) + 1
            max_rank = bisect_right(amounts, quantile)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_frequent_counterparties(events, exact):
    counts = exact.groupby(["payment_type", "counterparty_name"]).size()
    totals = exact.groupby("payment_type").size()
    result = tuples_of(estimates.find_frequent_counterparties(events))
    heavy_hitters = {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in result}
    for product, name, estimate, total in result:
        assert total == totals[product] and counts[product, name] >= 0.005 * total
        assert abs(estimate - counts[product, name]) <= 0.0025 * total


def test_stratified_sample(events, exact):
    sample_df = estimates.stratified_sample(events)
    sample_pdf = exact.merge(
        sample_df.select("event_id", "stratum_size", "weight").toPandas()
    )
    assert sample_pdf.weight.sum() == pytest.approx(len(exact))
    for (status, currency), stratum in exact.groupby(["status", "currency"]):
        stratum_sample = sample_pdf[
            (sample_pdf.status == status) & (sample_pdf.currency == currency)
        ]
        assert len(stratum_sample) == min(200, len(stratum)) and set(
            stratum_sample.stratum_size
        ) == {len(stratum)}
        for column in ("amount", "event_timestamp"):
            population, sample = np.sort(stratum[column]), np.sort(
                stratum_sample[column]
            )
            cdfs = [
                np.searchsorted(values, population, side="right") / len(values)
                for values in (population, sample)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.2

    assert_same_table(
        estimates.stratified_sample(events.union(events).repartition(3)), sample_df
    )
    assert tuples_of(
        estimates.stratified_sample(events, seed=1), "event_id"
    ) != tuples_of(sample_df, "event_id")
