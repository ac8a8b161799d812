"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes the Spark session, the previous stage's output and the input table directory. Null, empty and
duplicate rows are handled as documented by the stage's operator, and extra columns are passed through.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.llm import jobs
from cohortloom.llm.decontamination import drop_contaminated
from cohortloom.llm.exact_dedup import drop_exact_duplicates
from cohortloom.llm.jaccard_join import drop_near_duplicates
from cohortloom.llm.mixing import apply_mix_plan
from cohortloom.sources.tables import read_table
from cohortloom.storage.folders import scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``."""
    return docs.where(
        jobs.train_quality_model(spark, sf_dir).score() >= jobs.QUALITY_THRESHOLD
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates, linked by shingle set similarity."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mix plan, numbering each document's repeats in ``copy``."""
    return apply_mix_plan(docs, jobs.plan_standard_mix(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        with scratch_scope() as materialize_result:
            return materialize_result(stage(spark, run_stages(upstream_stages), sf_dir))

    return run_stages(STAGES)
