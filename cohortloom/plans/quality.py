"""Data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators.cells import build_cohort_cells
from cohortloom.operators.cleaning import clean
from cohortloom.operators.customers import customer_months
from cohortloom.quality import exports, files, lines
from cohortloom.sources.csv_exports import is_readable
from cohortloom.sources.tables import (
    read_clean_lines,
    read_export_files,
    read_raw_lines,
    read_table,
)
from cohortloom.storage.folders import materialize, write_table
from cohortloom.storage.tables import new_version


def validate_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every export file, and record the unreadable ones in a quarantine table."""
    validation_results = materialize(
        files.validate_files(read_export_files(spark, data_dir))
    )
    with new_version(spark, output_dir) as version_dir:
        write_table(
            validation_results.where(~is_readable()).select("url", "status"),
            version_dir,
        )
    return validation_results


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added, removed or reordered columns across each brand's exports."""
    brands = read_table(spark, data_dir, "brands")
    uploads = read_table(spark, data_dir, "uploads")
    return files.detect_schema_changes(
        brands, uploads, read_export_files(spark, data_dir)
    )


def quarantine_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw lines whose sales are excluded from the reports, with the reasons for each."""
    invalid_lines = lines.find_invalid_lines(read_raw_lines(spark, data_dir))
    with new_version(spark, output_dir) as version_dir:
        return write_table(invalid_lines, version_dir)


def upload_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ingested export's row counts, date range and data quality issues."""
    return lines.profile_exports(read_raw_lines(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each brand's exported and reported revenue, and fail on any unexplained difference."""
    raw_lines = read_raw_lines(spark, data_dir)
    return lines.reconcile(
        raw_lines, build_cohort_cells(customer_months(clean(raw_lines)))
    )


def overlapping_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of exports from the same brand that share duplicate lines."""
    return exports.export_overlaps(read_clean_lines(spark, data_dir))


def sales_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges that none of a brand's exports covers."""
    return exports.coverage_gaps(read_clean_lines(spark, data_dir))
