"""Jobs that run the corpus operators with production parameters on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    mixing,
    paragraph_dedup,
    quality,
    suffix_dedup,
    token_counts,
    toxicity,
)
from cohortloom.llm.documents import KEY
from cohortloom.llm.labels import HoldoutSplit, select_predictions
from cohortloom.sources.tables import read_table

# Data mix settings: source weights (assigned round-robin), size relative to the corpus, and maximum copies per text.
MIX_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MIX_MAX_COPIES = 2
# Holdout split and decision threshold for each classifier.
TOXICITY_HELD_OUT = HoldoutSplit(folds=5, remainder=0)
TOXICITY_THRESHOLD = 0.5
QUALITY_HELD_OUT = HoldoutSplit(folds=4, remainder=2)
QUALITY_THRESHOLD = 0.7


def plan_standard_mix(documents: DataFrame) -> DataFrame:
    """Build the data mix plan with the production settings."""
    return mixing.plan_mix(
        documents, mixing.weight_round_robin(MIX_WEIGHTS), MIX_SCALE, MIX_MAX_COPIES
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality model on the labeled documents outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~QUALITY_HELD_OUT.flag())
    return quality.train_quality(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model and predict the probability that each document is high quality."""
    score = train_quality_model(spark, data_dir).score()
    return select_predictions(
        read_table(spark, data_dir, "documents"),
        score,
        QUALITY_THRESHOLD,
        QUALITY_HELD_OUT,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity model and predict the probability that each document is toxic."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = toxicity.train_toxicity(documents, labels.where(~TOXICITY_HELD_OUT.flag()))
    return select_predictions(
        documents, model.score(spark), TOXICITY_THRESHOLD, TOXICITY_HELD_OUT
    )


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds an item of the benchmark, as it is or with other numbers, names or units."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_contamination(*tables)


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which document to keep."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).drop(*KEY)


def run_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using Jaccard similarity >= 0.75 on five-word shingles."""
    return jaccard_join.find_jaccard_components(
        read_table(spark, data_dir, "documents")
    ).drop(*KEY)


def run_paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that duplicate earlier ones from each document."""
    return paragraph_dedup.remove_repeated_paragraphs(
        read_table(spark, data_dir, "documents")
    )


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by previously seen 100-byte substrings, and hash the remainder."""
    deduplicated = suffix_dedup.remove_repeated_strings(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def run_token_histogram(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Build a histogram of document lengths in tokens, with the totals if each length were the context limit."""
    lengths = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), token_counts.read_ranks(rank_file)
    )
    return token_counts.build_length_histogram(lengths)


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix that rebalances sources to their target weights."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).drop(*KEY)
