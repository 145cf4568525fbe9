"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed character n-grams, and each document as a mixture of languages.
Expectation-maximisation (EM) estimates the proportions for a given set of languages. Stepwise selection adds or
removes languages until the log-likelihood, penalised per language, stops improving.
"""

import sys
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.errors import JobError
from payloom.llm.tasks import configure_python_tasks
from payloom.operators.projection import with_columns_evaluated_once

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
_NUM_FEATURES = 2**_FEATURE_BITS
_SMOOTHING = 0.02
_CHARACTERS_PER_STEP = 2**18
_EM_MAX_ITERATIONS = 100
_EM_TOLERANCE = 1e-3


class Prediction(NamedTuple):
    """A text's primary language, its confidence-weighted proportion, and the proportions of all detected languages."""

    lang_pred: str
    score: float
    proportions: dict[str, float]


class _Mixture(NamedTuple):
    penalised_likelihood: float
    components: list[int]
    shares: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Probabilities of each n-gram feature (rows) for each language (columns), using 1 MiB per language.

    The last column is a uniform background distribution for text that matches no known language.
    """

    languages: list[str]
    likelihoods: np.ndarray

    def predict(self, text: str | None, penalty: float = 2.0) -> Prediction:
        """Infer a text's language mixture, penalising each language by ``penalty`` times the log of the text length."""
        features, counts = _count_ngrams(text)
        if not len(features) or not self.languages:
            return Prediction(UNDETERMINED, 0.0, {})
        # Each character starts one n-gram of each length, so scale the counts to one observation per character.
        likelihoods = self.likelihoods.take(features, axis=0)
        weights = counts.astype(np.float32) / _MAX_NGRAM_LENGTH
        log_likelihoods = (weights @ np.log(likelihoods)).astype(np.float64)
        mixture = _select_components(
            likelihoods,
            weights,
            int(log_likelihoods.argmax()),
            penalty * np.log1p(weights.sum()),
        )

        shares = np.zeros(len(log_likelihoods))
        shares[mixture.components] = mixture.shares
        primary_index = int(
            (shares if shares[:-1].any() else log_likelihoods)[:-1].argmax()
        )
        odds = np.exp(log_likelihoods - log_likelihoods.max())
        confidence = (
            odds[mixture.components].sum() / odds.sum()
            if len(mixture.components) == 1
            else 1.0
        )
        proportions = {
            language: float(share)
            for language, share in zip(self.languages, shares)
            if share
        }
        return Prediction(
            self.languages[primary_index],
            min(float(shares[primary_index] * confidence), 1.0),
            proportions,
        )


def train_language_model(
    labelled_df: DataFrame, max_languages: int = 200
) -> LanguageModel:
    """Train a model from the n-gram counts of each full ``text`` by ``lang``, ignoring rows with no label or no letters.

    Raises ``JobError`` for more than ``max_languages`` distinct labels, which bounds the size of the broadcast model.
    """
    configure_python_tasks(labelled_df.sparkSession)
    training_df = labelled_df.select(
        "lang", F.make_valid_utf8("text").alias("text")
    ).filter(F.col("lang") != UNDETERMINED)
    if training_df.select("lang").distinct().count() > max_languages:
        raise JobError(
            f"The documents have more than {max_languages} different language labels."
        )
    partial_counts_df = training_df.mapInArrow(
        _count_by_language, "lang string, feature long, count long"
    )
    totals = (
        partial_counts_df.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    labels = totals["lang"].combine_chunks().dictionary_encode()
    languages, columns = np.unique(
        labels.dictionary.to_numpy(zero_copy_only=False), return_inverse=True
    )
    counts = np.zeros((_NUM_FEATURES, len(languages) + 1))
    counts[totals["feature"].to_numpy(), columns[labels.indices.to_numpy()]] = totals[
        "count"
    ].to_numpy()
    counts[:, -1] = 1
    smoothed = (1 - _SMOOTHING) * counts / counts.sum(
        axis=0
    ) + _SMOOTHING / _NUM_FEATURES
    return LanguageModel(languages.tolist(), smoothed.astype(np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``proportions`` (a map keyed by language) for each row.

    Predictions use the full text and no other column. The score is the primary language's proportion, reduced when
    a short text fits another language almost as well. Text in unknown languages is excluded from the proportions.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty. Ties are
    broken by language sort order. Duplicate rows are preserved, and empty input returns no rows.
    """
    predictions_df = documents.select(
        "doc_id", _predict_language(documents.sparkSession, model).alias("prediction")
    )
    return predictions_df.select("doc_id", "prediction.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_share: float = 0.5,
) -> DataFrame:
    """Keep rows with at least ``min_share`` of their text in ``languages`` (default: all of the model's languages).

    Texts without letters are dropped. If the model is empty, all other rows are kept.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    target_languages = list(model.languages if languages is None else languages)
    proportions = _predict_language(documents.sparkSession, model)["proportions"]
    scored_df = with_columns_evaluated_once(
        documents.select(F.struct("*").alias("document"), "text"),
        proportions=proportions,
    )
    shares = F.map_values(
        F.map_filter("proportions", lambda language, _: language.isin(target_languages))
    )
    target_share = F.aggregate(shares, F.lit(0.0), lambda total, share: total + share)
    return scored_df.filter(target_share >= min_share).select("document.*")


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    configure_python_tasks(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    fields = {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "proportions": pa.map_(pa.string(), pa.float64()),
    }

    @F.arrow_udf("lang_pred string, score double, proportions map<string, double>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_model.value.predict(text.as_py())._asdict() for text in texts],
            pa.struct(fields),
        )

    return predict(F.make_valid_utf8("text"))


def _select_components(
    likelihoods: np.ndarray, weights: np.ndarray, first: int, component_penalty: float
) -> _Mixture:
    """Greedily add or remove components, starting from ``first``, until the penalised likelihood stops improving."""
    best = _fit_mixture(likelihoods, weights, [first], component_penalty)
    while True:
        # The log-likelihood is concave in the shares, so only components with a positive directional derivative can help.
        gradients = (
            (weights / (likelihoods[:, best.components] @ best.shares))
            @ likelihoods
            / weights.sum()
        )
        candidate_sets = [
            [*best.components, added]
            for added in np.flatnonzero(gradients > 1)
            if added not in best.components
        ]
        if len(best.components) > 2:
            candidate_sets += [
                [index for index in best.components if index != dropped]
                for dropped in best.components
            ]
        candidates = [
            _fit_mixture(likelihoods, weights, components, component_penalty)
            for components in candidate_sets
        ]
        new_best = max(
            [best, *candidates], key=lambda mixture: mixture.penalised_likelihood
        )
        if new_best is best:
            return best
        best = new_best


def _fit_mixture(
    likelihoods: np.ndarray,
    weights: np.ndarray,
    components: list[int],
    component_penalty: float,
) -> _Mixture:
    """Estimate the maximum-likelihood shares of ``components`` using expectation-maximisation."""
    component_likelihoods = likelihoods[:, components]
    shares = np.full(len(components), 1 / len(components), np.float32)
    for _ in range(_EM_MAX_ITERATIONS if len(components) > 1 else 0):
        expected_counts = shares * (
            (weights / (component_likelihoods @ shares)) @ component_likelihoods
        )
        previous_shares = shares
        shares = expected_counts / expected_counts.sum()
        if np.abs(shares - previous_shares).max() < _EM_TOLERANCE:
            break
    log_likelihood = float(
        weights @ np.log(component_likelihoods @ shares, dtype=np.float64)
    )
    return _Mixture(
        log_likelihood - component_penalty * len(components), components, shares
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: defaultdict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(_NUM_FEATURES, np.int64)
    )
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            features, counts = _count_ngrams(text.as_py())
            totals[language][features] += counts
    for language, counts in totals.items():
        observed = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(observed)),
                "feature": observed,
                "count": counts[observed],
            }
        )


def _count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct features and their counts, ignoring case and collapsing consecutive non-letters to one separator."""
    symbols = _build_lowercase_table().take(
        np.frombuffer(f" {text or ''} ".encode("utf-32-le"), "<u4")
    )
    is_letter = symbols > 0
    if not is_letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    symbols = symbols[np.append(True, is_letter[1:] | is_letter[:-1])] + np.uint32(1)
    if len(symbols) <= _CHARACTERS_PER_STEP:
        return np.unique(_extract_features(symbols), return_counts=True)
    counts = np.zeros(_NUM_FEATURES, np.int64)
    for start in range(0, len(symbols), _CHARACTERS_PER_STEP):
        counts += np.bincount(
            _extract_features(symbols[start:]), minlength=_NUM_FEATURES
        )
    return np.flatnonzero(counts), counts[counts > 0]


def _extract_features(symbols: np.ndarray) -> np.ndarray:
    """Return hashed features for the n-grams that start in the first ``_CHARACTERS_PER_STEP`` symbols."""
    features = []
    hashes = np.zeros(min(len(symbols), _CHARACTERS_PER_STEP), np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        last_symbols = symbols[shift : shift + _CHARACTERS_PER_STEP]
        hashes = hashes[: len(last_symbols)]
        hashes = ((hashes ^ (hashes >> 15)) + last_symbols) * np.uint32(0x9E3779B1)
        features.append(hashes >> (32 - _FEATURE_BITS))
    return np.concatenate(features)


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(character.lower()[0]) if character.isalpha() else 0
            for character in characters
        ),
        np.uint32,
    )
