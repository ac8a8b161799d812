"""Toxicity scoring with a logistic regression trained by FTRL-proximal.

Each text is represented as a set of hashed unigrams, bigrams, skip-grams and word prefixes. Prefixes let inflected
forms share features. Each feature is scaled by its log frequency ratio between toxic and clean texts. Learning rates
are per coordinate, and the L1 penalty leaves nearly all weights at exactly zero, so the model is sparse and is
broadcast to the executors. It never exceeds ``N_FEATURES`` entries.

Texts are scored without truncation. A null or empty text has no features and is scored by the intercept alone. Every
row is scored, including duplicates. Training needs both a toxic and a clean example; otherwise all texts get the
smoothed fraction of toxic examples, which is below 0.5 if there are none.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm import arrays
from cohortloom.llm.documents import WHITE_SPACE, text_or_empty
from cohortloom.llm.labels import sample_training_data
from cohortloom.storage.folders import materialize, scratch_scope

_FEATURE_BITS = 22
N_FEATURES = 1 << _FEATURE_BITS
_PUNCTUATION_TABLE = arrays.make_normalization_table(WHITE_SPACE + string.punctuation)
_PAIR_DISTANCES, _STEM_BYTES = (1, 2), (5, 6, 7)
# Feature scales are smoothed with this many pseudo-counts at the base rate, which downweights rare features.
_PRIOR_COUNT = 8
_INTERCEPT_SCALE = 10.0


class FtrlParams(NamedTuple):
    """Hyperparameters for FTRL-proximal (McMahan et al., 2013)."""

    alpha: float = 0.2
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 1.0
    epochs: int = 6

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from each coordinate's adjusted gradient sum ``z`` and squared gradient sum ``n``."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray, scales: np.ndarray
    ) -> np.ndarray:
        """Fit weights to examples given as arrays of feature indices, using each feature's scale as its value."""
        z_state = np.zeros(len(scales))
        n_state = np.zeros(len(scales))
        for _ in range(self.epochs):
            for features, label in zip(examples, labels):
                values = scales[features]
                z = z_state[features]
                n = n_state[features]
                weights = self.weights(z, n)
                gradient = (arrays.sigmoid((weights * values).sum()) - label) * values
                n_state[features] = updated_n = n + gradient**2
                z_state[features] = (
                    z
                    + gradient
                    - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
                )
        return self.weights(z_state, n_state)


class ToxicityModel(NamedTuple):
    """A sparse logistic regression model that stores only features with nonzero weights."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, spark: SparkSession) -> Column:
        """Return a column with the probability that each row's ``text`` is toxic."""
        broadcast_model = spark.sparkContext.broadcast(tuple(self))

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            features, weights, intercept = broadcast_model.value
            dense_weights = np.zeros(N_FEATURES, np.float32)
            dense_weights[features] = weights
            is_active, margins = dense_weights != 0, []
            for rows in arrays.iter_text_slices(texts):
                hashed_features = extract_hashed_features(texts[rows])
                active_features = hashed_features.where(
                    is_active[hashed_features.values]
                ).distinct()
                margins.append(
                    arrays.Ragged(
                        dense_weights[active_features.values], active_features.bounds
                    ).sums()
                )
            return pa.array(arrays.sigmoid(np.concatenate(margins) + intercept))

        return probability(text_or_empty())


def extract_hashed_features(texts: pa.Array) -> arrays.Ragged:
    """Return each text's hashed features, with duplicates. A missing word pair or prefix falls back to the unigram."""
    words = arrays.split_words(texts, _PUNCTUATION_TABLE)
    hashes, bounds = words.hashes
    remaining = np.repeat(bounds[1:], words.hashes.sizes) - np.arange(len(hashes))
    prefixes = arrays.sliding_uint64(words.data.values)[words.starts]
    pairs = [
        np.where(
            remaining > distance,
            arrays.combine(hashes + distance, np.roll(hashes, -distance)),
            hashes,
        )
        for distance in _PAIR_DISTANCES
    ]
    stems = [
        np.where(
            words.ends - words.starts >= size,
            arrays.mix64(prefixes & (1 << 8 * size) - 1),
            hashes,
        )
        for size in _STEM_BYTES
    ]
    feature_groups = [
        (group >> 64 - _FEATURE_BITS).astype(np.int32)
        for group in (hashes, *pairs, *stems)
    ]
    return arrays.Ragged(
        np.stack(feature_groups, axis=1).ravel(), bounds * len(feature_groups)
    )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 48 << 20,
    ftrl: FtrlParams = FtrlParams(),
) -> ToxicityModel:
    """Train on ``labels.toxic`` in memory, using a sample of full texts capped at ``max_rows`` and ``max_bytes``."""
    with scratch_scope():
        sample = materialize(
            sample_training_data(documents, labels, "toxic", max_rows).distinct()
        )
        sizes = (
            sample.select("draw", F.octet_length("text").alias("size"))
            .orderBy("draw")
            .limit(max_rows)
            .toArrow()
        )
        draws_in_budget = sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) <= max_bytes
        ]
        is_selected = (
            F.col("draw") <= int(draws_in_budget[-1])
            if len(draws_in_budget)
            else F.lit(False)
        )
        examples = sample.where(is_selected).toArrow().sort_by("draw")
    return fit_toxicity(
        examples["text"].combine_chunks(), examples["label"].to_numpy(), ftrl
    )


def fit_toxicity(
    texts: pa.Array, labels: np.ndarray, ftrl: FtrlParams = FtrlParams()
) -> ToxicityModel:
    """Fit a model to in-memory texts, processing them in input order."""
    if labels.all() or not labels.any():
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 2)
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), float(np.log(odds)))
    scales = _compute_feature_scales(texts, labels)
    selected = np.flatnonzero(scales)
    feature_index = np.full(N_FEATURES, -1, np.int32)
    feature_index[selected] = np.arange(len(selected))
    examples = []
    for rows in arrays.iter_text_slices(texts):
        hashed_features, bounds = extract_hashed_features(texts[rows]).distinct()
        indexed = arrays.Ragged(feature_index[hashed_features], bounds)
        examples += [
            np.append(ids, np.int32(len(selected)))
            for ids in indexed.where(indexed.values >= 0).lists()
        ]
    values = np.append(scales[selected], _INTERCEPT_SCALE)
    weights = ftrl.fit(examples, labels, values) * values
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(selected[nonzero], weights[nonzero], float(weights[-1]))


def _compute_feature_scales(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return each feature's toxic-to-clean log frequency ratio, or 0 if negative or seen in fewer than two texts."""
    clean, toxic = doc_counts = np.zeros((2, N_FEATURES), np.float32)
    for rows in arrays.iter_text_slices(texts):
        for features, label in zip(
            extract_hashed_features(texts[rows]).distinct().lists(), labels[rows]
        ):
            doc_counts[label][features] += 1
    base_rate = (toxic.sum() + 1) / (doc_counts.sum() + 2)
    ratio = (toxic / base_rate + _PRIOR_COUNT) / (
        clean / (1 - base_rate) + _PRIOR_COUNT
    )
    return np.log(np.maximum(ratio, 1)) * (clean + toxic > 1)
