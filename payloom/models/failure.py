"""Payment failure prediction, using only features available at the time of the attempt."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.analytics.selections import deduplicate_events
from payloom.errors import NotStoredError
from payloom.functions.times import utc_hour_of_day
from payloom.models.scorecard import Scorecard, Features, sigmoid
from payloom.schema import HOME_CURRENCY
from payloom.sinks.output import write_table
from payloom.sources import files
from payloom.workspace import materialize, working_tables

_ATTEMPT_COLUMNS = (
    "customer_id",
    "payment_type",
    "payment_method",
    "amount",
    "currency",
    "event_timestamp",
    "metadata__mcc_code",
)
_SCORECARD_FILE = "_scorecard.json"

# Prior precision: per-customer log-odds adjustments have a standard deviation of about 1 / sqrt of this value.
_CUSTOMER_SHRINKAGE = 4.0


def get_terminal_events(events: DataFrame) -> DataFrame:
    """Return deduplicated completed and failed events, with the model's input columns and the ``failed`` label."""
    terminal_events = events.filter(F.col("status").isin("completed", "failed"))
    return deduplicate_events(
        terminal_events.withColumn("failed", F.col("status") == "failed"),
        *_ATTEMPT_COLUMNS,
        "failed",
    )


@working_tables()
def train(attempts: DataFrame, path: str) -> None:
    """Train on the output of :func:`get_terminal_events` and save the model to ``path``.

    A scorecard models the payment features. Customer ids have too high a cardinality for a scorecard, so
    per-customer adjustments are stored in a separate table. Each measures observed minus expected failures,
    shrunk towards zero for customers with little data.
    """
    features = _feature_columns()
    attempts = materialize(attempts.drop("event_id"), "attempts")
    scorecard = Scorecard.fit(attempts, features, F.col("failed"))
    expected = F.col("expected")
    residual_sum = F.sum(F.col("failed").cast("int") - expected)
    variance_sum = F.sum(expected * (1 - expected))
    by_customer = attempts.withColumn(
        "expected", sigmoid(scorecard.log_odds(features))
    ).groupBy("customer_id")
    write_table(
        by_customer.agg(
            (residual_sum / (variance_sum + _CUSTOMER_SHRINKAGE)).alias("adjustment")
        ),
        path,
    )
    files.write_json(
        attempts.sparkSession, files.join(path, _SCORECARD_FILE), asdict(scorecard)
    )


@dataclass(frozen=True)
class FailureModel:
    """A trained model for scoring batch or streaming events."""

    scorecard: Scorecard
    customers: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FailureModel":
        """Load the model that :func:`train` saved to ``path``."""
        scorecard_fields = files.read_json(spark, files.join(path, _SCORECARD_FILE))
        if scorecard_fields is None:
            raise NotStoredError(f"There is no finished failure model at {path}.")
        return cls(
            Scorecard(**scorecard_fields),
            spark.read.schema("customer_id string, adjustment double").parquet(path),
        )

    def score(self, events: DataFrame) -> DataFrame:
        """Add ``failure_probability``. Nulls, unseen values and new customers are treated as average."""
        log_odds = self.scorecard.log_odds(_feature_columns()) + F.coalesce(
            "adjustment", F.lit(0.0)
        )
        with_adjustments = events.join(self.customers, "customer_id", "left")
        return with_adjustments.select(
            *events.columns, sigmoid(log_odds).alias("failure_probability")
        )


def _feature_columns() -> Features:
    hour = utc_hour_of_day("event_timestamp")
    log_amount = F.log1p(F.abs("amount"))
    return {
        "product": F.col("payment_type"),
        "method": F.col("payment_method"),
        "merchant_category": F.col("metadata__mcc_code"),
        "currency": F.col("currency"),
        "foreign": F.col("currency") != HOME_CURRENCY,
        "hour": hour,
        "part_of_day": F.floor(hour / 3),
        "size": F.floor(log_amount),
        "rough_size": F.floor(log_amount / 2),
    }
