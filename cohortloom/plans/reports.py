"""Jobs that build, publish and deliver the six cohort reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.days import INFERRED_FORMAT, ISO_FORMAT
from cohortloom.operators.cells import cohort_metrics
from cohortloom.plans.defaults import BRAND_ID, BRAND_NAME, KNOWN_RENAMES, RUN_TIME
from cohortloom.reports import bundles, csv_files, deliveries, manifest, serving
from cohortloom.reports.matrices import matrix_cells, report_matrices
from cohortloom.schema import (
    BY_MONTH,
    BY_PRODUCT,
    LTV,
    OFFSET,
    REPEAT_RATE,
    REQUIRED_COLUMNS,
    REVENUE,
    require_known,
)
from cohortloom.sources.requests import distinct_requests
from cohortloom.sources.tables import read_clean_lines, read_table
from cohortloom.storage.folders import new_folder
from cohortloom.storage.tables import StoredTable, current_version

_VALUE_NAMES = {LTV: "ltv", REVENUE: "revenue", REPEAT_RATE: "repeat_purchase_rate"}


def _build_matrices(
    spark: SparkSession, data_dir: str, report_type: str, cohort_type: str
) -> DataFrame:
    return report_matrices(
        cohort_metrics(read_clean_lines(spark, data_dir), [cohort_type]), [report_type]
    )


def _build_read_options(
    spark: SparkSession, day_format: str, renames: str | None, renames_dir: str | None
) -> bundles.ReadOptions:
    """Build read options from a date format and an optional column mapping.

    ``renames_dir``, the output directory of ``map_renamed_columns``, takes precedence over ``renames``, a string of
    the form ``name=required_column,...``.
    """
    if renames_dir:
        return bundles.ReadOptions(
            day_format,
            spark.read.parquet(f"{current_version(spark, renames_dir)}/renames"),
        )
    column_mapping = (
        dict(pair.rpartition("=")[::2] for pair in renames.split(","))
        if renames
        else {}
    )
    require_known("required column", column_mapping.values(), REQUIRED_COLUMNS)
    return bundles.ReadOptions(day_format, column_mapping or None)


def _write_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    report_type: str,
    cohort_type: str,
) -> DataFrame:
    """Write one report as a wide CSV file per brand, and return its cells."""
    matrices = _build_matrices(spark, data_dir, report_type, cohort_type)
    csv_files.write_brand_reports(
        matrices,
        output_dir or new_folder(spark, "reports"),
        f"{report_type}_{cohort_type}.csv",
    )
    value = F.col("value").alias(_VALUE_NAMES[report_type])
    return matrix_cells(matrices).select(
        "brand_id", "cohort", OFFSET, "cohort_size", value
    )


def ltv_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report cumulative spend per customer, by month of first purchase."""
    return _write_report(spark, data_dir, output_dir, LTV, BY_MONTH)


def revenue_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report monthly revenue, by month of first purchase."""
    return _write_report(spark, data_dir, output_dir, REVENUE, BY_MONTH)


def repeat_rate_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the monthly repeat purchase rate, by month of first purchase."""
    return _write_report(spark, data_dir, output_dir, REPEAT_RATE, BY_MONTH)


def ltv_by_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report cumulative spend per customer, by first product."""
    return _write_report(spark, data_dir, output_dir, LTV, BY_PRODUCT)


def revenue_by_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report monthly revenue, by first product."""
    return _write_report(spark, data_dir, output_dir, REVENUE, BY_PRODUCT)


def repeat_rate_by_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the monthly repeat purchase rate, by first product."""
    return _write_report(spark, data_dir, output_dir, REPEAT_RATE, BY_PRODUCT)


def report_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each brand's repeat rate by product report to CSV, and read the files back."""
    reports_dir = output_dir or new_folder(spark, "reports")
    file_name = f"{REPEAT_RATE}_{BY_PRODUCT}.csv"
    matrices = _build_matrices(spark, data_dir, REPEAT_RATE, BY_PRODUCT)
    csv_files.write_brand_reports(matrices, reports_dir, file_name)
    return csv_files.read_brand_reports(matrices, reports_dir, file_name)


def report_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish a manifest of each report's types, date range and file name."""
    table = StoredTable(spark, output_dir or new_folder(spark, "manifest"))
    return manifest.publish_manifest(table, read_clean_lines(spark, data_dir), run_time)


def report_bundle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    brand_name: str = BRAND_NAME,
    brand_id: str = BRAND_ID,
    run_time: datetime = RUN_TIME,
    day_format: str = ISO_FORMAT,
    renames: str | None = None,
    renames_dir: str | None = None,
) -> DataFrame:
    """Publish one brand's six reports and manifest from its uploaded CSV exports."""
    uploads = read_table(spark, data_dir, "uploads")
    files = read_table(spark, data_dir, "export_files")
    bundles_dir = output_dir or new_folder(spark, "bundles")
    read_options = _build_read_options(spark, day_format, renames, renames_dir)
    return bundles.publish_brand(
        uploads, files, brand_name, brand_id, run_time, bundles_dir, read_options
    )


def report_bundles_all_brands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    day_format: str = ISO_FORMAT,
    renames: str | None = None,
    renames_dir: str | None = None,
) -> DataFrame:
    """Publish every brand's bundle, isolating per-brand failures and keeping bundles completed by earlier attempts."""
    brands, uploads, files = (
        read_table(spark, data_dir, name)
        for name in ("brands", "uploads", "export_files")
    )
    bundles_dir = output_dir or new_folder(spark, "bundles")
    read_options = _build_read_options(spark, day_format, renames, renames_dir)
    return bundles.publish_all_brands(
        brands, uploads, files, run_time, bundles_dir, read_options
    )


def recover_brand_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    renames: str | None = KNOWN_RENAMES,
    renames_dir: str | None = None,
) -> DataFrame:
    """Republish every brand's bundle, inferring local date formats and mapping renamed columns."""
    brands, uploads, files = (
        read_table(spark, data_dir, name)
        for name in ("brands", "uploads", "export_files")
    )
    bundles_dir = output_dir or new_folder(spark, "bundles")
    read_options = _build_read_options(spark, INFERRED_FORMAT, renames, renames_dir)
    return bundles.republish_all_brands(
        brands, uploads, files, run_time, bundles_dir, read_options
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each logged request has a brand name and a brand ID."""
    return distinct_requests(read_table(spark, data_dir, "report_requests"))


def serve_report_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day_format: str = ISO_FORMAT,
    renames: str | None = None,
    renames_dir: str | None = None,
) -> DataFrame:
    """Publish the bundles for the logged requests, and record each request's outcome."""
    request_log, uploads, files = (
        read_table(spark, data_dir, name)
        for name in ("report_requests", "uploads", "export_files")
    )
    bundles_dir = output_dir or new_folder(spark, "bundles")
    read_options = _build_read_options(spark, day_format, renames, renames_dir)
    return serving.serve_requests(
        request_log, uploads, files, bundles_dir, read_options
    )


def resume_report_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Queue the undelivered reports for valid requests in an outbox table."""
    requests = read_table(spark, data_dir, "report_requests")
    attempts = read_table(spark, data_dir, "delivery_log")
    return deliveries.sync_outbox(
        StoredTable(spark, output_dir or new_folder(spark, "outbox")),
        requests,
        attempts,
    )


def report_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which uploads were available to each request, and when a later upload made its reports stale."""
    return serving.request_freshness(
        read_table(spark, data_dir, "report_requests"),
        read_table(spark, data_dir, "uploads"),
    )
