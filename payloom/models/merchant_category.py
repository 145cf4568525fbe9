"""Merchant category code (MCC) prediction from merchant names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.analytics.selections import deduplicate_events
from payloom.functions.text import weighted_mode, is_non_empty, normalize_name
from payloom.operators.projection import union_all
from payloom.workspace import materialize, release, run_concurrently

_NGRAM_LENGTH = 4

# Vote weights are integers so that ties do not depend on summation order. An exact name match
# outweighs any number of n-gram matches.
_NGRAM_WEIGHT = 10**6
_EXACT_MATCH_WEIGHT = 10**17


def get_card_events_with_merchant(events: DataFrame) -> DataFrame:
    """Return deduplicated card events that have a merchant name, with their ``mcc_code`` (null if missing)."""
    card_events = events.filter(
        (F.col("source_system") == "cards") & is_non_empty("counterparty_name")
    )
    with_mcc = card_events.withColumn(
        "mcc_code", F.nullif("metadata__mcc_code", F.lit(""))
    )
    return deduplicate_events(with_mcc, "counterparty_name", "mcc_code")


def predict_categories(examples: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``predicted_mcc`` to ``targets``, learned from the ``counterparty_name`` and ``mcc_code`` of ``examples``.

    A known name gets its most frequent code. An unseen or misspelled name is classified by a weighted vote of
    its character 4-grams. Each n-gram votes for the most common code among the names that contain it, weighted
    by how strongly those names agree. Names with no matches fall back to the most common code overall. Case and
    spacing are ignored, and text processing runs once per distinct name.
    """
    normalized_name = normalize_name(F.upper(F.lower("counterparty_name"))).alias(
        "name"
    )
    name_code_counts = (
        examples.groupBy("counterparty_name", "mcc_code")
        .count()
        .select(normalized_name, "mcc_code", "count")
    )
    known_names, target_names = run_concurrently(
        examples.sparkSession,
        lambda: materialize(
            _top_code_per_key(name_code_counts, "name", F.col("count")), "known-names"
        ),
        lambda: materialize(
            targets.select("counterparty_name").distinct().select("*", normalized_name),
            "new-names",
        ),
    )

    agreement = F.col("backing") / (F.col("votes") + 1)
    ngram_codes = _top_code_per_key(_explode_ngrams(known_names), "fragment", F.lit(1))
    ngram_weights = materialize(
        ngram_codes.withColumn("weight", F.ceil(agreement**4 * _NGRAM_WEIGHT)),
        "fragments",
    )
    ngram_matches = _explode_ngrams(target_names).join(ngram_weights, "fragment")
    exact_matches = target_names.join(known_names, "name").withColumn(
        "weight", F.lit(_EXACT_MATCH_WEIGHT)
    )
    top_codes = _top_code_per_key(
        union_all([ngram_matches, exact_matches]), "counterparty_name", F.col("weight")
    )
    predictions = materialize(
        top_codes.select("counterparty_name", F.col("mcc_code").alias("guess")),
        "guesses",
    )
    release(target_names, ngram_weights)

    fallback = (
        known_names.groupBy("mcc_code").count().agg(weighted_mode("mcc_code", "count"))
    )
    with_predictions = targets.join(predictions, "counterparty_name", "left")
    return with_predictions.select(
        *targets.columns, F.coalesce("guess", fallback.scalar()).alias("predicted_mcc")
    )


def _top_code_per_key(votes: DataFrame, key: str, weight: Column) -> DataFrame:
    """Return the highest-weighted code per ``key``, with its weight (``backing``) and the total weight (``votes``)."""
    code_weights = votes.groupBy(key, "mcc_code").agg(F.sum(weight).alias("tally"))
    return code_weights.groupBy(key).agg(
        weighted_mode("mcc_code", "tally").alias("mcc_code"),
        F.max("tally").alias("backing"),
        F.sum("tally").alias("votes"),
    )


def _explode_ngrams(names: DataFrame) -> DataFrame:
    padded = F.concat(F.lit(" "), "name", F.lit(" "))
    ngram_pattern = F.lit(rf"(?s)(?=(.{{{_NGRAM_LENGTH}}})).")
    return names.withColumn(
        "fragment",
        F.explode(F.array_distinct(F.regexp_extract_all(padded, ngram_pattern, 1))),
    )
