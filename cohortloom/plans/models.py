"""Model training and scoring jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.days import timestamp_ntz_literal
from cohortloom.models import (
    alive,
    bootstrap,
    column_roles,
    propensity,
    recommendations,
    seasons,
    segments,
    spend,
    titles,
)
from cohortloom.operators.cells import cohort_metrics
from cohortloom.operators.salting import balanced_join
from cohortloom.plans.defaults import OPEN_FROM, TRAINING_CUTOFF
from cohortloom.schema import BY_PRODUCT
from cohortloom.sources.csv_exports import inspect_files, rename_columns, scan_inspected
from cohortloom.sources.tables import read_clean_lines, read_export_files
from cohortloom.storage.folders import materialize, write_table
from cohortloom.storage.tables import new_version


def ltv_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each product cohort's lifetime value."""
    return bootstrap.bootstrap_ltv_intervals(read_clean_lines(spark, data_dir))


def repeat_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: datetime = TRAINING_CUTOFF,
    open_from: datetime = OPEN_FROM,
) -> DataFrame:
    """Train and save a six-month repeat purchase propensity model, and score every customer."""
    features = materialize(
        propensity.build_first_date_features(
            read_clean_lines(spark, data_dir), test_from, open_from
        )
    )
    model = propensity.fit_propensity(features)
    with new_version(spark, output_dir) as version_dir:
        model.save(version_dir)
    return propensity.score_propensity(model, features)


def customer_ltv_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
    feature_reach: float = spend.FEATURE_CLIP_LIMIT,
    max_multiple: float = spend.MAX_SPEND_MULTIPLE,
) -> DataFrame:
    """Train and save a model of next year's spend, and return predicted and actual spend per customer."""
    features = materialize(
        spend.build_spend_features(read_clean_lines(spark, data_dir), cutoff)
    )
    model = spend.fit_spend(features, feature_reach, max_multiple)
    with new_version(spark, output_dir) as version_dir:
        model.save(version_dir)
    return spend.score_spend(model, features)


def customer_alive_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a repeat purchase model per brand, and estimate the probability that each customer is still active."""
    return alive.predict_alive_probabilities(read_clean_lines(spark, data_dir))


def age_period_cohort_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate month-cohort effects on repeat purchases, controlling for cohort age and calendar period."""
    return seasons.fit_age_and_calendar_effects(read_clean_lines(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five behavioural segments by recency, frequency and spend."""
    return segments.segment_customers(read_clean_lines(spark, data_dir))


def next_product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five products to each customer, based on sales before ``cutoff``."""
    return recommendations.recommend(
        read_clean_lines(spark, data_dir).where(
            F.col("day") < timestamp_ntz_literal(cutoff)
        )
    )


def map_renamed_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect renamed required columns, and write the column mapping and the recovered lines."""
    files = read_export_files(spark, data_dir)
    with new_version(spark, output_dir) as version_dir:
        renames = write_table(
            column_roles.find_renamed_columns(files), f"{version_dir}/renames"
        )
        affected_files = balanced_join(
            files, renames.where(F.col("source_column").isNotNull()), ["url"], "semi"
        )
        scan = scan_inspected(rename_columns(inspect_files(affected_files), renames))
        write_table(scan.records, f"{version_dir}/recovered_lines")
    return renames


def canonical_product_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product's spelling, size and personalisation variants to one canonical title."""
    return titles.canonical_titles(read_clean_lines(spark, data_dir))


def canonical_product_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product-cohort metrics with all variants of a product in one cohort."""
    lines = titles.with_canonical_titles(read_clean_lines(spark, data_dir))
    return cohort_metrics(lines, [BY_PRODUCT]).drop("cohort_type")
