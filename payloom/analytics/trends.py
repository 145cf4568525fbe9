"""Time series of payment volume, failure rates and counterparty rankings.

Events are first aggregated by day or month, so window functions run over aggregates rather than raw events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payloom.analytics.selections import completed, with_counterparty
from payloom.functions.times import utc_date, utc_month
from payloom.operators.salting import salted_join
from payloom.workspace import materialize


def fill_calendar(
    daily: DataFrame,
    keys: Sequence[str],
    date_column: str,
    start_date: Column,
    end_date: Column,
) -> DataFrame:
    """Return one row per key and date from ``start_date`` through ``end_date``, zero-filling missing dates."""
    date_spine = (
        daily.select(*keys)
        .distinct()
        .withColumn(date_column, F.sequence(start_date, end_date))
    )
    return (
        date_spine.withColumn(date_column, F.explode(date_column))
        .join(daily, [*keys, date_column], "left")
        .fillna(0)
    )


def daily_volume_trend(events: DataFrame) -> DataFrame:
    """Build a gap-filled daily volume series per payment type and currency.

    Each row includes the 7-day moving average, the month-to-date total and the ratio to the same day
    of the previous week.
    """
    keys = ["payment_type", "currency"]
    by_day = events.groupBy(*keys, utc_date("event_timestamp").alias("payment_date"))
    daily = materialize(
        by_day.agg(F.count("*").alias("txn_count"), F.sum("amount").alias("amount")),
        "daily",
    )
    start_date, end_date = (
        daily.agg(agg_func("payment_date")).scalar() for agg_func in (F.min, F.max)
    )

    series_window = Window.partitionBy(*keys).orderBy("payment_date")
    week_window = series_window.rowsBetween(-6, Window.currentRow)
    month_window = Window.partitionBy(*keys, F.trunc("payment_date", "month")).orderBy(
        "payment_date"
    )
    total = F.col("amount").cast("double")
    return fill_calendar(daily, keys, "payment_date", start_date, end_date).select(
        "payment_date",
        *keys,
        "txn_count",
        total.alias("total_amount"),
        (
            F.sum("amount").over(week_window).cast("double")
            / F.count("*").over(week_window)
        ).alias("avg_amount_7d"),
        F.sum("amount").over(month_window).cast("double").alias("month_to_date_amount"),
        F.try_divide(total, F.lag(total, 7).over(series_window)).alias("week_ratio"),
    )


def failure_rate_spikes(
    events: DataFrame, min_failures: int = 3, factor: int = 2
) -> DataFrame:
    """Compare each source's daily failure rate with its baseline over the previous seven days.

    A day is a spike if it has at least ``min_failures`` failures and at least ``factor`` times the baseline rate.
    Rates are compared by cross-multiplying counts, so rounding cannot exclude a day exactly at the threshold.
    """
    daily = events.groupBy(
        "source_system", utc_date("event_timestamp").alias("event_date")
    ).agg(
        F.count("*").alias("total"),
        F.count_if(F.col("status") == "failed").alias("failed"),
    )
    baseline_window = (
        Window.partitionBy("source_system")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-7, -1)
    )
    total, failed = F.col("total"), F.col("failed")
    baseline_total = F.sum(total).over(baseline_window)
    baseline_failed = F.sum(failed).over(baseline_window)
    is_elevated = (
        failed.cast("decimal(19,0)") * baseline_total
        >= total.cast("decimal(19,0)") * baseline_failed * factor
    )
    return daily.withColumns(
        {
            "failure_rate": failed / total,
            "baseline_rate": baseline_failed / baseline_total,
            "is_spike": F.coalesce(
                (failed >= min_failures) & is_elevated, F.lit(False)
            ),
        }
    )


def monthly_counterparty_ranking(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` counterparties by completed amount per month, payment type and currency.

    Each row includes its share of the group total and its previous month's rank, even if that was outside
    the top N. No group is fully sorted: each task shuffles only its local ``top_n`` rows, and the previous
    rank is computed by counting the counterparties that ranked higher.
    """
    group_keys = ["event_month", "payment_type", "currency"]
    payments = with_counterparty(completed(events)).withColumn(
        "event_month", utc_month("event_timestamp")
    )
    totals = materialize(
        payments.groupBy(*group_keys, "counterparty").agg(
            F.sum("amount").alias("amount")
        ),
        "totals",
    )

    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("amount"), "counterparty"
    )
    ranked = totals.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top_n
    )
    top_ranked = materialize(ranked, "leaders")

    previous_totals = totals.withColumns(
        {
            "event_month": F.add_months("event_month", 1),
            "standing": F.struct(F.negative("amount"), "counterparty"),
        }
    )
    top_ranked_previous = previous_totals.join(
        top_ranked, [*group_keys, "counterparty"], "semi"
    ).groupBy(*group_keys)
    previous_sort_keys = top_ranked_previous.agg(
        F.collect_list("standing").alias("leaders")
    )
    previous_ranks = (
        salted_join(
            previous_totals, previous_sort_keys, group_keys, spread_by=["counterparty"]
        )
        .select(*group_keys, "standing", F.explode("leaders").alias("leader"))
        .filter(F.col("standing") <= F.col("leader"))
        .groupBy(*group_keys, "leader.counterparty")
        .agg(F.count("*").alias("previous_rank"))
    )

    group_totals = totals.groupBy(*group_keys).agg(
        F.sum("amount").cast("double").alias("group_amount")
    )
    amount = F.col("amount").cast("double")
    return (
        top_ranked.join(group_totals, group_keys)
        .join(previous_ranks, [*group_keys, "counterparty"], "left")
        .select(
            *group_keys,
            F.col("rank").cast("long"),
            "counterparty",
            amount.alias("total_amount"),
            F.try_divide(amount, "group_amount").alias("share"),
            "previous_rank",
        )
    )
