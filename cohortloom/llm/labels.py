"""Labeled data for the classifiers: holdout splits and size-limited training samples."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.documents import text_or_empty
from cohortloom.operators.salting import balanced_join
from cohortloom.storage.folders import materialize


class HoldoutSplit(NamedTuple):
    """A hash-based split that holds out documents where ``crc32(str(doc_id)) % folds == remainder``."""

    folds: int
    remainder: int

    def flag(self) -> Column:
        """Return the boolean ``held_out`` column. Rows with a null ID are never held out and have no label."""
        return (
            (F.crc32(F.col("doc_id").cast("string")) % self.folds)
            .eqNullSafe(self.remainder)
            .alias("held_out")
        )


def sample_training_data(
    documents: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Sample up to ``max_ids`` labeled IDs and return their ``text``, ``label`` and a pseudo-random ``draw``.

    Labels other than 0 and 1 are ignored, as are IDs with conflicting labels. All rows with a sampled ID are included.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("greatest"))
        .where(F.col("label") == F.col("greatest"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_ids)
        .select("doc_id", "label")
    )
    sample = balanced_join(
        documents.select("doc_id", text_or_empty()),
        materialize(sampled_labels),
        ["doc_id"],
    )
    return sample.select(F.xxhash64("doc_id", "text").alias("draw"), "text", "label")


def select_predictions(
    documents: DataFrame, score: Column, threshold: float, holdout: HoldoutSplit
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) per row."""
    scored = documents.select("doc_id", holdout.flag(), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
