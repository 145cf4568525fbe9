"""Logistic regression on categorical features, stored as a lookup table of weights."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.amounts import exact_sum
from payloom.functions.arrays import array_literal, bisect_right, let
from payloom.workspace import materialize_with_metrics, working_tables

# Maps each feature name to the expression that computes its categorical value.
Features = Mapping[str, Column]

_NUM_HASH_BUCKETS = 2**20


@dataclass(frozen=True)
class Scorecard:
    """Linear model whose log-odds are ``intercept`` plus one weight per feature value. Unseen values add zero.

    Feature values are hashed into about a million buckets, which bounds the model size without dropping rare
    values. ``slots`` lists the used buckets in ascending order, and ``weights`` holds the matching weights.
    """

    intercept: float
    slots: list[int]
    weights: list[float]

    @classmethod
    @working_tables()
    def fit(
        cls,
        train_df: DataFrame,
        features: Features,
        label: Column,
        shrinkage: float = 10.0,
    ) -> "Scorecard":
        """Fit a model that predicts ``label``. The L2 penalty ``shrinkage`` pulls rare values' weights towards zero.

        Examples with identical features and label are aggregated into one weighted row in a single pass,
        so the solver only iterates over the aggregated rows.
        """
        hashed_features = _hash_features(features).cast("array<string>")
        aggregated = train_df.groupBy(
            hashed_features.alias("levels"), label.cast("int").alias("label")
        ).count()
        weighted_df, metrics = materialize_with_metrics(
            aggregated.withColumn("levels", F.array_compact("levels")),
            "examples",
            levels=F.max(F.size("levels")),
            total=exact_sum("count"),
            positive=exact_sum(F.col("count") * F.col("label")),
        )
        num_positive = metrics["positive"]
        num_negative = metrics["total"] - metrics["positive"]
        if not (metrics["levels"] and num_positive and num_negative):
            return cls(math.log((num_positive + 0.5) / (num_negative + 0.5)), [], [])

        # This solver uses line search. Plain Newton's method takes fewer steps but diverges on heavily weighted rows.
        penalty = shrinkage / metrics["total"]
        solver = LogisticRegression(
            weightCol="count",
            regParam=penalty,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )
        encoder = CountVectorizer(
            inputCol="levels", outputCol="features", vocabSize=_NUM_HASH_BUCKETS
        ).fit(weighted_df)
        model = solver.fit(encoder.transform(weighted_df))
        weights = dict(
            sorted(
                zip(
                    map(int, encoder.vocabulary),
                    model.coefficients.toArray().tolist(),
                    strict=True,
                )
            )
        )
        return cls(model.intercept, list(weights), list(weights.values()))

    def log_odds(self, features: Features) -> Column:
        """Return each row's log-odds as a native Spark expression."""
        buckets = array_literal(self.slots, "long")
        weights = array_literal(self.weights, "double")

        def add_weight(acc: Column, bucket: Column) -> Column:
            index = bisect_right(buckets, bucket, len(self.slots)) - 1
            return acc + let(
                index,
                lambda i: F.when(
                    F.get(buckets, i) == bucket, F.get(weights, i)
                ).otherwise(0.0),
            )

        return F.aggregate(_hash_features(features), F.lit(self.intercept), add_weight)


def _hash_features(features: Features) -> Column:
    """Return an array with the hash bucket of each feature value, or null where the value is missing."""

    def hash_feature(name: str, value: Column) -> Column:
        return F.when(
            value.isNotNull(),
            F.pmod(
                F.xxhash64(F.lit(name), value.cast("string")), F.lit(_NUM_HASH_BUCKETS)
            ),
        )

    return F.array(*(hash_feature(name, value) for name, value in features.items()))


def sigmoid(log_odds: Column) -> Column:
    """Convert ``log_odds`` to a probability."""
    return 1 / (1 + F.exp(-log_odds))
