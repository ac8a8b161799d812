"""Test the toxicity and quality classifiers on held-out documents, and their learners against known solutions."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortloom.llm import jobs
from cohortloom.llm.additive_model import BoostingParams, fit_additive_model
from cohortloom.llm.labels import HoldoutSplit, select_predictions, sample_training_data
from cohortloom.llm.quality import FEATURE_NAMES, extract_features, train_quality
from cohortloom.llm.toxicity import (
    FtrlParams,
    fit_toxicity,
    extract_hashed_features,
    train_toxicity,
)
from tests.llm.corpus import edge_case_rows, random_text, table, collect_tuples

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize(
    ("job", "label", "folds", "remainder", "threshold", "accuracy"),
    [
        (jobs.toxicity_scores, "toxic", 5, 0, 0.5, 0.98),
        (jobs.quality_scores, "quality", 4, 2, 0.7, 0.98),
    ],
)
def test_classifies_held_out_documents_without_label_leakage(
    spark, samples_dir, tmp_path, job, label, folds, remainder, threshold, accuracy
):
    labels = pd.read_parquet(f"{samples_dir}/sf0.1/labels.parquet")
    is_held_out = labels["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == remainder
    )
    labels.assign(**{label: labels[label] ^ is_held_out}).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{samples_dir}/sf0.1/documents.parquet"
    )
    scores = labels.merge(job(spark, str(tmp_path)).toPandas(), on="doc_id")
    assert scores["held_out"].equals(is_held_out)
    assert (scores["predicted"] == (scores["score"] >= threshold)).all()
    assert (scores["predicted"] == scores[label])[is_held_out].mean() >= accuracy


@pytest.mark.parametrize(
    "labelled",
    [[], [(9001, 1, 0), (9004, 1, 1), (9005, 0, 0), (9006, None, None), (None, 0, 1)]],
)
def test_scores_edge_case_rows_and_empty_tables(spark, labelled):
    documents = table(spark, edge_case_rows())
    labels = spark.createDataFrame(labelled, LABELS_SCHEMA)
    for score in (
        train_toxicity(documents, labels).score(spark),
        train_quality(documents, labels).score(),
    ):
        rows = select_predictions(documents, score, 0.5, HoldoutSplit(5, 0)).collect()
        assert len(rows) == len(edge_case_rows()) and all(
            0 <= row.score <= 1 and row.held_out is not None for row in rows
        )
        assert len({row.score for row in rows if row.doc_id in (9001, 9002)}) == 1
        assert table(spark, []).select(score).count() == 0


def test_training_sample_is_capped_and_skips_conflicting_or_invalid_labels(spark):
    documents = table(spark, [(doc_id, "text") for doc_id in range(50)])
    labels = spark.createDataFrame(
        [(0, 0, 0), (0, 1, 0), (1, 1, 0), (1, 1, 0), (2, 7, 0), (3, None, 0)],
        LABELS_SCHEMA,
    )
    assert collect_tuples(
        sample_training_data(documents, labels, "quality", 10), "label"
    ) == [(1,)]
    assert (
        sample_training_data(
            documents, documents.withColumn("quality", F.lit(1)), "quality", 10
        ).count()
        == 10
    )


def test_single_ftrl_step_matches_hand_computed_weights():
    # The gradient is (0.5 - 1) * 4 = -2 on the first coordinate and -0.5, within the L1 threshold, on the second.
    ftrl = FtrlParams(alpha=0.5, beta=1, l1=1, l2=2, epochs=1)
    weights = ftrl.fit([np.array([0, 1])], np.array([1]), np.array([4.0, 1.0, 1.0]))
    assert weights.tolist() == pytest.approx([(2 - 1) / ((1 + 2) / 0.5 + 2), 0, 0])


def test_sparse_model_learns_toxic_skip_gram_of_neutral_words():
    # Synthetic labels: "go ... away" is toxic, and "away ... go" is not.
    labels = np.array([random.Random(seed).random() < 0.3 for seed in range(500)], int)
    word_pairs = [("away", "go"), ("go", "away")]
    texts = [
        f"{random_text(i, 40)} {word_pairs[label][0]} w{i}, {word_pairs[label][1].upper()}!"
        for i, label in enumerate(labels)
    ]
    model = fit_toxicity(pa.array(texts[:400]), labels[:400])
    weights = dict(zip(model.features, model.weights))
    held_out_features = (
        extract_hashed_features(pa.array(texts[400:])).distinct().lists()
    )
    margins = np.array(
        [
            model.intercept + sum(weights.get(feature, 0) for feature in row)
            for row in held_out_features
        ]
    )
    assert ((margins > 0) == labels[400:]).all() and len(weights) < 50


def test_additive_model_learns_xor_only_with_pairwise_interaction():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)
    baseline, pairwise = (
        fit_additive_model(features[:2000], labels[:2000], BoostingParams(pairs=pairs))
        for pairs in (0, 1)
    )
    accuracies = [
        ((model.probabilities(features[2000:]) > 0.5) == labels[2000:]).mean()
        for model in (baseline, pairwise)
    ]
    assert (
        pairwise.terms[-1].features == (1, 3)
        and accuracies[0] < 0.6 < 0.93 < accuracies[1]
    )


def test_quality_features_match_hand_computed_values():
    first_row, empty_row, row = (
        dict(zip(FEATURE_NAMES, values))
        for values in extract_features(pa.array(["go", "", "Go go | 42!\nend."]))
    )
    assert not any(empty_row.values()) and first_row["doubled_words"] == 0
    assert row == pytest.approx(
        dict.fromkeys(
            ["upper_case", "full_stops", "exclamations", "symbols", "line_feeds"],
            1 / 16,
        )
        | dict.fromkeys(["symbol_words", "doubled_words", "repeated_words"], 1 / 5)
        | dict.fromkeys(["commas", "long_words", "repeated_phrases"], 0)
        | {
            "digits": 2 / 16,
            "spaces": 3 / 16,
            "log_words": np.log(6),
            "bytes_per_word": 12 / 5,
            "short_words": 4 / 5,
        }
    )
