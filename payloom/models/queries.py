"""Entry points that train and apply the models on the event history in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.text import is_non_empty
from payloom.functions.times import utc_day_start
from payloom.models import (
    failure,
    forecast,
    merchant_category,
    propensity,
    segments,
    unusual,
)
from payloom.sources.tables import read_history
from payloom.workspace import output_path

# Default train/test split: models train on events before this UTC date and are evaluated on the rest.
DEFAULT_CUTOFF = date(2025, 6, 1)


def predict_payment_failure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a failure model on payments before ``cutoff``, save it, and score the remaining payments."""
    history = read_history(spark, data_dir)
    before_cutoff = F.col("event_timestamp") < utc_day_start(cutoff)
    path = output_path(spark, output_dir, "failure_model")
    failure.train(failure.get_terminal_events(history.filter(before_cutoff)), path)
    scored = failure.FailureModel.load(spark, path).score(
        failure.get_terminal_events(history.filter(~before_cutoff))
    )
    return scored.select("event_id", "failed", "failure_probability")


def forecast_daily_volume(
    spark: SparkSession, data_dir: str, train_end: date = date(2025, 6, 16)
) -> DataFrame:
    """Forecast each product's daily event count two weeks ahead and return it alongside the actuals."""
    return forecast.forecast_daily_counts(read_history(spark, data_dir), train_end)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by activity, payment size, product mix and foreign currency use."""
    return segments.segment_customers(read_history(spark, data_dir))


def next_product_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Score each customer's propensity to adopt each unused product within 30 days."""
    return propensity.next_product_propensity(read_history(spark, data_dir), cutoff)


def predict_merchant_category(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict category codes from merchant names for card events that lack one or occur on or after ``cutoff``."""
    history = read_history(spark, data_dir)
    is_train = (F.col("event_timestamp") < utc_day_start(cutoff)) & is_non_empty(
        "metadata__mcc_code"
    )
    train_df = merchant_category.get_card_events_with_merchant(history.filter(is_train))
    inference_df = merchant_category.get_card_events_with_merchant(
        history.filter(~is_train.eqNullSafe(True))
    )
    return merchant_category.predict_categories(train_df, inference_df)


def score_unusual_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payments by how far they deviate from the customer's usual amounts, times, currencies and payees."""
    return unusual.score_payments(read_history(spark, data_dir))
