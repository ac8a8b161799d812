"""Score text quality with an additive model over a few document-level features.

The features need no word list, so they work for any language with space-separated words. The model is a set of small
lookup tables that can be inspected and plotted, and scoring a batch takes one lookup and addition per table.

Null text is treated as empty, with all features equal to 0. Every row is scored, including duplicates. Training needs
both positive and negative examples; otherwise every text is scored with the smoothed positive rate, which is 0.75 when
there are no examples at all.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm import arrays
from cohortloom.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from cohortloom.llm.documents import WHITE_SPACE, text_or_empty
from cohortloom.llm.labels import sample_training_data
from cohortloom.storage.folders import scratch_scope

# Character classes used for the ratio features. A character belongs to the first class that contains it.
_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "symbols": string.punctuation,
    "line_feeds": "\n",
    "spaces": WHITE_SPACE,
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            index
            for index, chars in enumerate(_CHARACTER_CLASSES.values())
            if chr(byte) in chars
        ),
        len(_CHARACTER_CLASSES),
    )
    for byte in range(256)
)
_SYMBOL_CLASS = list(_CHARACTER_CLASSES).index("symbols")
FEATURE_NAMES = [
    *_CHARACTER_CLASSES,
    "log_words",
    "bytes_per_word",
    "short_words",
    "long_words",
    "symbol_words",
    "doubled_words",
    "repeated_words",
    "repeated_phrases",
]


class QualityModel(NamedTuple):
    """An additive model whose features are indexed in ``FEATURE_NAMES`` order."""

    tables: AdditiveModel

    def score(self) -> Column:
        """Return a column with the probability that each row's ``text`` is high quality."""

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            return pa.array(self.tables.probabilities(extract_features(texts)))

        return probability(text_or_empty())


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURE_NAMES`` order."""
    return np.concatenate(
        [
            _extract_slice_features(texts[rows])
            for rows in arrays.iter_text_slices(texts)
        ]
    )


def _extract_slice_features(texts: pa.Array) -> np.ndarray:
    words = arrays.split_words(texts)
    n_words = words.hashes.sizes
    n_bytes = words.data.sizes - 1
    word_lengths = words.ends - words.starts
    class_ids = np.frombuffer(
        arrays.encode_utf8(texts, b"\0").values.tobytes().translate(_BYTE_TO_CLASS),
        np.uint8,
    )
    n_classes = len(_CHARACTER_CLASSES) + 1
    bin_ids = np.repeat(np.arange(len(texts)) * n_classes, words.data.sizes) + class_ids
    class_ratios = (
        np.bincount(bin_ids).reshape(-1, n_classes)[:, :-1]
        / np.maximum(n_bytes, 1)[:, None]
    )

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return arrays.Ragged(values, words.hashes.bounds).sums() / np.maximum(
            n_words, 1
        )

    def duplicate_ratio(items: arrays.Ragged) -> np.ndarray:
        return (items.sizes - items.distinct().sizes) / np.maximum(items.sizes, 1)

    features = dict(zip(_CHARACTER_CLASSES, class_ratios.T)) | {
        "log_words": np.log1p(n_words),
        "bytes_per_word": mean_per_word(word_lengths),
        "short_words": mean_per_word(word_lengths <= 3),
        "long_words": mean_per_word(word_lengths >= 20),
        "symbol_words": mean_per_word(
            (class_ids[words.starts] == _SYMBOL_CLASS)
            | (class_ids[words.ends - 1] == _SYMBOL_CLASS)
        ),
        "doubled_words": mean_per_word(
            ~(
                arrays.run_start_mask(words.hashes.values)
                | arrays.run_start_mask(arrays.run_indices(n_words))
            )
        ),
        "repeated_words": duplicate_ratio(words.hashes),
        "repeated_phrases": duplicate_ratio(arrays.shingle_hashes(words.hashes, 3)),
    }
    return np.stack([features[name] for name in FEATURE_NAMES], axis=1)


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    boosting: BoostingParams = BoostingParams(),
) -> QualityModel:
    """Train on ``labels.quality`` using at most ``max_rows`` sampled rows. Collects their features, not their text."""

    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_features(texts)))

    with scratch_scope():
        sample = sample_training_data(documents, labels, "quality", max_rows)
        examples = sample.select(
            "draw", "label", featurize("text").alias("row")
        ).distinct()
        examples = examples.orderBy("draw").limit(max_rows).toArrow()
    is_positive = examples["label"].to_numpy()
    if is_positive.all() or not is_positive.any():
        odds = (is_positive.sum() + 3) / (len(is_positive) - is_positive.sum() + 1)
        return QualityModel(AdditiveModel(float(np.log(odds)), []))
    features = (
        examples["row"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return QualityModel(fit_additive_model(features, is_positive, boosting))
