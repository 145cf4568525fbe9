"""Daily event count forecasts for each payment type."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from payloom.analytics.trends import fill_calendar
from payloom.functions.times import utc_date
from payloom.workspace import materialize

# The median absolute deviation times this estimates the standard deviation of normal noise.
_MAD_TO_DEVIATION = 1.4826
_OUTLIER_DEVIATIONS = 3
_MEDIAN_WINDOW_WEEKS = 12
_HALF_LIFE_DAYS = 84


def forecast_daily_counts(
    events: DataFrame, train_end_date: date, days_ahead: int = 14
) -> DataFrame:
    """Forecast ``days_ahead`` days after ``train_end_date``, alongside actual counts and a historical mean baseline.

    The forecast is a linear trend multiplied by a day-of-week factor. Both are fitted to the full training
    period, using exponentially decaying weights with a twelve-week half-life.
    """
    by_day = events.groupBy("payment_type", utc_date("event_timestamp").alias("day"))
    daily = materialize(by_day.agg(F.count("*").alias("actual_count")), "daily")
    day, count = F.col("day"), F.col("actual_count")
    daily_with_history = daily.join(
        daily.filter(day <= train_end_date), "payment_type", "semi"
    )
    first_day = daily.agg(F.min(day)).scalar()
    last_day = F.lit(train_end_date + timedelta(days=days_ahead))

    observed = F.when(day <= train_end_date, count)
    weight = F.when(
        day <= train_end_date,
        F.pow(0.5, F.datediff(F.lit(train_end_date), day) / _HALF_LIFE_DAYS),
    )
    baseline = F.avg(observed).over(Window.partitionBy("payment_type"))
    series = fill_calendar(
        daily_with_history, ["payment_type"], "day", first_day, last_day
    ).withColumns(
        {
            "seen": observed,
            "weight": weight,
            "weekday": F.dayofweek(day),
            "baseline_count": baseline,
        }
    )
    return (
        _extrapolate(_clip_outliers(series))
        .filter(day > train_end_date)
        .select(
            "payment_type",
            day.alias("forecast_date"),
            count,
            "baseline_count",
            "forecast_count",
        )
    )


def _clip_outliers(series: DataFrame) -> DataFrame:
    """Clip counts far from their weekday's rolling median, so a day loaded twice does not distort the trend."""
    weekday_window = Window.partitionBy("payment_type", "weekday").orderBy("day")
    rolling_window = weekday_window.rowsBetween(
        -_MEDIAN_WINDOW_WEEKS, _MEDIAN_WINDOW_WEEKS
    )
    observed = F.col("seen")
    median = F.col("usual")
    stddev = F.greatest(
        F.percentile(F.abs(observed - median), 0.5).over(rolling_window)
        * _MAD_TO_DEVIATION,
        F.sqrt(median + 1),
    )
    clipped = F.least(
        F.greatest(observed, median - F.col("reach")), median + F.col("reach")
    )
    return (
        series.withColumn("usual", F.percentile(observed, 0.5).over(rolling_window))
        .withColumn("reach", stddev * _OUTLIER_DEVIATIONS)
        .withColumn("seen", F.when(observed.isNotNull(), clipped))
    )


def _extrapolate(series: DataFrame) -> DataFrame:
    product_window = Window.partitionBy("payment_type")
    weekday_window = Window.partitionBy("payment_type", "weekday")
    observed = F.col("seen")
    weight = F.col("weight")
    time = F.unix_date("day")
    trend = F.col("trend")

    def weighted_ratio(
        numerator: Column, denominator: Column, window: WindowSpec = product_window
    ) -> Column:
        return F.try_divide(
            F.sum(weight * numerator).over(window),
            F.sum(weight * denominator).over(window),
        )

    # Centre time within each weekday so that weekly seasonality does not bias the slope.
    one, centred_time = F.lit(1), F.col("lead")
    centred = series.withColumn(
        "lead", F.round(time - weighted_ratio(time, one, weekday_window), 9)
    )
    slope = F.coalesce(
        weighted_ratio(observed * centred_time, centred_time * centred_time), F.lit(0.0)
    )
    with_trend = centred.withColumn(
        "trend",
        F.greatest(
            weighted_ratio(observed, one) + slope * (time - weighted_ratio(time, one)),
            F.lit(0.0),
        ),
    )
    return with_trend.withColumn(
        "forecast_count",
        trend * F.coalesce(weighted_ratio(observed, trend, weekday_window), F.lit(1.0)),
    )
