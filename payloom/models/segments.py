"""Customer segmentation by activity, payment size, product mix and foreign currency use."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.analytics.selections import filter_completed_customer_events
from payloom.functions.amounts import money_sum
from payloom.schema import HOME_CURRENCY
from payloom.workspace import materialize_with_metrics, run_concurrently

_SHARE_COLUMNS = {
    "card_transaction": "card_share",
    "transfer": "transfer_share",
    "bill_payment": "bill_share",
}
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def build_customer_features(events: DataFrame) -> DataFrame:
    """Aggregate completed payments per customer: count, mean amount, product shares and foreign currency share."""
    count = F.count("*")
    share_conditions = {
        name: F.col("payment_type") == product
        for product, name in _SHARE_COLUMNS.items()
    }
    share_conditions["foreign_share"] = F.col("currency") != HOME_CURRENCY
    return (
        filter_completed_customer_events(events)
        .groupBy("customer_id")
        .agg(
            count.alias("txn_count"),
            (money_sum() / count).alias("avg_amount"),
            *(
                (F.count_if(condition) / count).alias(name)
                for name, condition in share_conditions.items()
            ),
        )
    )


def segment_customers(
    events: DataFrame, num_segments: int = 5, num_runs: int = 3, seed: int = 0
) -> DataFrame:
    """Return :func:`build_customer_features` with a ``segment`` from k-means on the standardised features.

    Count and amount are log-transformed so that one very large account does not form its own cluster. K-means
    can converge to a poor local optimum, so it is run ``num_runs`` times and the lowest-cost model is kept.
    """
    features = [
        F.log("txn_count"),
        F.log1p(F.abs("avg_amount")),
        *map(F.col, [*_SHARE_COLUMNS.values(), "foreign_share"]),
    ]
    means, stddevs = (
        F.array(*map(agg_func, features)) for agg_func in (F.avg, F.stddev_pop)
    )
    customers, stats = materialize_with_metrics(
        build_customer_features(events), "habits", means=means, deviations=stddevs
    )
    scaled = [
        (
            (feature - mean) / stddev
            if (stddev or 0) > _CONSTANT_FEATURE_TOLERANCE
            else F.lit(0.0)
        )
        for feature, mean, stddev in zip(
            features, stats["means"], stats["deviations"], strict=True
        )
    ]
    # K-means fails if k exceeds the number of distinct points.
    num_segments = customers.select(*scaled).distinct().limit(num_segments).count()
    if num_segments < 2:
        return customers.withColumn("segment", F.lit(0))

    points = customers.withColumn("features", array_to_vector(F.array(*scaled)))
    estimators = [
        KMeans(k=num_segments, seed=seed + run, predictionCol="segment", tol=0.02)
        for run in range(num_runs)
    ]
    models = run_concurrently(
        events.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )
