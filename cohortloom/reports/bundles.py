"""Build and publish report bundles (six report files and a manifest) from uploaded CSV exports.

All bundles are built by one set of Spark jobs, with no per-brand loop. A manifest left by an earlier attempt is
truncated before the reports are written, and the new manifest is written last. The files a manifest lists are
therefore always complete and consistent with each other.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.days import (
    ISO_FORMAT,
    format_run_timestamp,
    timestamp_ntz_literal,
)
from cohortloom.functions.paths import partition_dir_name
from cohortloom.operators.cells import build_cohort_cells, with_ratios
from cohortloom.operators.cleaning import is_identified, parse_non_empty_lines
from cohortloom.operators.customers import (
    monthly_summaries,
    with_imputed_products,
    with_offsets,
)
from cohortloom.operators.salting import balanced_join
from cohortloom.reports.csv_files import write_reports
from cohortloom.reports.manifest import file_name, explode_reports, overwrite_run
from cohortloom.reports.matrices import matrix_cells, report_matrices
from cohortloom.schema import CUSTOMER_COLUMNS, OFFSET
from cohortloom.sources.brand_sales import SUCCESS, load_sales
from cohortloom.sources.csv_exports import Renames
from cohortloom.storage.files import write_files, write_text_files
from cohortloom.storage.folders import Location, materialize
from cohortloom.storage.tables import StoredTable

MANIFEST_COLUMNS = {
    "brand_id": "string",
    "report_type": "string",
    "cohort_type": "string",
    "n_cohorts": "bigint",
    "n_offsets": "bigint",
    "customers": "bigint",
    "value_sum": "double",
    "file_name": "string",
    "start_date": "string",
    "end_date": "string",
}
_NAMED_REPORT_KEY = ["brand_name", "report_type", "cohort_type"]
_CELL_COLUMNS = ["report_type", "cohort_type", "cohort", OFFSET, "cohort_size", "value"]


class BundleError(ValueError):
    """Raised when reports cannot be built from a brand's exports."""

    def __init__(self, brand_name: str, cause: str):
        super().__init__(f"No reports for {brand_name!r}: {cause}")
        self.cause = cause


class ReadOptions(NamedTuple):
    """Options for reading exports. By default, only ISO dates are accepted and no columns are renamed."""

    day_format: str = ISO_FORMAT
    renames: Renames | None = None


class ComputedReports(NamedTuple):
    outcomes: DataFrame
    """One row per ``brand_name``: its ``status``, and on success its dates, ``day_format`` and ``undated_lines``."""
    matrices: DataFrame
    """The matrix rows of all six reports, keyed by ``brand_name``."""


def compute_reports(
    brand_names: DataFrame,
    uploads: DataFrame,
    files: DataFrame,
    read_options: ReadOptions = ReadOptions(),
) -> ComputedReports:
    """Compute the reports for each ``brand_name``. Names must be unique, and failures are isolated per name."""
    # Lines are grouped by brand name alone, so use the name as the brand id until publishing.
    brands = brand_names.select("brand_name", F.col("brand_name").alias("brand_id"))
    sales = load_sales(brands, uploads, files, read_options.renames)
    # Undated lines are only counted, so aggregate them as anonymous lines with a null month.
    lines = parse_non_empty_lines(sales.lines, read_options.day_format).withColumn(
        "customer_email", F.when(F.col("day").isNotNull(), F.col("customer_email"))
    )
    summaries = with_offsets(
        monthly_summaries(lines, extra=[F.max("day_format").alias("day_format")])
    )
    stats_columns = "first_day", "last_day", "n_lines", "day_format"
    customer_months = materialize(
        summaries.select(
            *CUSTOMER_COLUMNS,
            "first_month",
            "first_product",
            OFFSET,
            "total_sales",
            "has_repeat",
            *stats_columns,
        )
    )
    cells = build_cohort_cells(
        with_imputed_products(
            customer_months.where(is_identified()).drop(*stats_columns)
        ),
        borrow=False,
    )
    return ComputedReports(
        materialize(
            _brand_outcomes(sales.statuses, customer_months).withColumnRenamed(
                "brand_id", "brand_name"
            )
        ),
        report_matrices(with_ratios(cells)).withColumnRenamed("brand_id", "brand_name"),
    )


def _brand_outcomes(statuses: DataFrame, customer_months: DataFrame) -> DataFrame:
    has_lines = F.count("first_day") > 0
    undated_count = F.sum(
        F.when(F.col("first_day").isNull(), F.col("n_lines")).otherwise(0)
    )
    return (
        customer_months.unionByName(statuses, allowMissingColumns=True)
        .groupBy("brand_id")
        .agg(
            F.when((F.max("status") == SUCCESS) & ~has_lines, "no_lines")
            .otherwise(F.max("status"))
            .alias("status"),
            F.min("first_day").cast("date").cast("string").alias("start_date"),
            F.max("last_day").cast("date").cast("string").alias("end_date"),
            F.when(has_lines, F.max("day_format")).alias("day_format"),
            F.when(has_lines, undated_count).alias("undated_lines"),
        )
    )


def _matrix_totals(matrices: DataFrame) -> DataFrame:
    row_sum = F.aggregate(
        F.array_compact("values"), F.lit(0.0), lambda total, value: total + value
    )
    return matrices.groupBy(*_NAMED_REPORT_KEY).agg(
        F.count("*").alias("n_cohorts"),
        F.max(F.array_size("offsets")).cast("long").alias("n_offsets"),
        F.sum("cohort_size").alias("customers"),
        # Sum as decimals to keep the total deterministic across runs.
        F.sum(row_sum.cast("decimal(38,14)")).cast("double").alias("value_sum"),
    )


def publish(bundles: DataFrame, reports: ComputedReports, output_dir: str) -> DataFrame:
    """Write the bundles whose reports were computed successfully, and return their manifest rows.

    ``bundles`` must have ``brand_name``, ``brand_id``, ``run_stamp`` and a ``folder`` relative to ``output_dir``.
    """
    successful_bundles = bundles.join(
        reports.outcomes.where(F.col("status") == SUCCESS), "brand_name"
    )
    manifests = materialize(
        explode_reports(successful_bundles)
        .select("*", file_name())
        .join(_matrix_totals(reports.matrices), _NAMED_REPORT_KEY, "left")
        .fillna(0)
    )
    report_paths = manifests.select(
        *_NAMED_REPORT_KEY, F.concat_ws("/", "folder", "file_name").alias("path")
    )
    report_rows = balanced_join(reports.matrices, report_paths, _NAMED_REPORT_KEY)
    empty_reports = manifests.where(F.col("n_cohorts") == 0).select(
        F.concat_ws("/", "folder", "file_name").alias("path")
    )
    manifest_lines = manifests.select(
        F.format_string("%s/manifest_%s.json", "folder", "run_stamp").alias("path"),
        "position",
        F.to_json(F.struct(*MANIFEST_COLUMNS)).alias("line"),
    )
    if Location(bundles.sparkSession, output_dir).exists():
        empty_manifests = manifest_lines.where(F.col("position") == 1).withColumn(
            "content", F.lit("")
        )
        write_files(empty_manifests, output_dir, only_existing=True)
    write_reports(
        report_rows.unionByName(empty_reports, allowMissingColumns=True), output_dir
    )
    write_text_files(manifest_lines, output_dir, order=["position"])
    return manifests


def read_manifests(
    spark: SparkSession, output_dir: str, run_time: datetime
) -> DataFrame:
    """Read the manifest rows of all brands with a complete bundle for this run time."""
    pattern = f"{output_dir}/brand_id=*/manifest_{run_time:%Y%m%d_%H%M%S}.json"
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in MANIFEST_COLUMNS.items()
    )
    return spark.read.json(
        [pattern] if Location(spark, pattern).last_match() else [], schema
    )


def _brand_bundles(brands: DataFrame, run_time: datetime) -> DataFrame:
    run_stamp = format_run_timestamp(timestamp_ntz_literal(run_time))
    return brands.select(
        "brand_name",
        "brand_id",
        run_stamp.alias("run_stamp"),
        partition_dir_name("brand_id").alias("folder"),
    )


def publish_brand(
    uploads: DataFrame,
    files: DataFrame,
    brand_name: str,
    brand_id: str,
    run_time: datetime,
    output_dir: str,
    read_options: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Publish one brand's bundle under its brand id, and return one row per published cell.

    Raises ``ValueError`` for an empty name or id. Raises ``BundleError`` before writing anything if the exports
    cannot be used. A rerun with the same run time overwrites that run's files.
    """
    if not brand_name or not brand_id:
        raise ValueError("Both a brand name and a brand id are required")
    brand = uploads.sparkSession.sql(
        "VALUES (?, ?) AS brand(brand_name, brand_id)", [brand_name, brand_id]
    )
    reports = compute_reports(brand, uploads, files, read_options)
    status = reports.outcomes.first()["status"]
    if status != SUCCESS:
        raise BundleError(brand_name, status)
    manifests = publish(_brand_bundles(brand, run_time), reports, output_dir)
    cells = balanced_join(matrix_cells(reports.matrices), manifests, _NAMED_REPORT_KEY)
    return cells.select(
        "brand_id", *_CELL_COLUMNS, "file_name", "start_date", "end_date"
    )


def _publish_brands(
    brands: DataFrame, reports: ComputedReports, run_time: datetime, output_dir: str
) -> DataFrame:
    """Publish successful brands, record failures and their causes in ``failed_brands``, and return the failures."""
    publish(_brand_bundles(brands, run_time), reports, output_dir)
    failed_brands = (
        brands.join(reports.outcomes, "brand_name")
        .where(F.col("status") != SUCCESS)
        .select("brand_id", "status")
    )
    return overwrite_run(
        StoredTable(brands.sparkSession, f"{output_dir}/failed_brands"),
        failed_brands,
        run_time,
    )


def republish_all_brands(
    brands: DataFrame,
    uploads: DataFrame,
    files: DataFrame,
    run_time: datetime,
    output_dir: str,
    read_options: ReadOptions,
) -> DataFrame:
    """Republish every brand's bundle, overwriting any for this run time, and return the published cells.

    Each cell includes its brand's ``day_format`` and ``undated_lines`` count. Failed brands have only a ``status``.
    """
    reports = compute_reports(
        brands.select("brand_name").distinct(), uploads, files, read_options
    )
    failed_brands = _publish_brands(brands, reports, run_time, output_dir)
    outcomes = materialize(brands.join(reports.outcomes, "brand_name"))
    cells = balanced_join(matrix_cells(reports.matrices), outcomes, ["brand_name"])
    columns = (
        "brand_id",
        "status",
        "day_format",
        "undated_lines",
        *_CELL_COLUMNS,
        "start_date",
        "end_date",
    )
    return cells.select(*columns).unionByName(failed_brands, allowMissingColumns=True)


def publish_all_brands(
    brands: DataFrame,
    uploads: DataFrame,
    files: DataFrame,
    run_time: datetime,
    output_dir: str,
    read_options: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Publish every brand's bundle, and return six rows per brand with its ``status`` and manifest.

    Brands that already have a manifest for this run time are skipped, so an interrupted run can be resumed.
    Failed brands and their causes are recorded in the ``failed_brands`` table.
    """
    spark = brands.sparkSession
    pending_brands = materialize(
        brands.join(
            read_manifests(spark, output_dir, run_time), "brand_id", "left_anti"
        )
    )
    reports = compute_reports(
        pending_brands.select("brand_name").distinct(), uploads, files, read_options
    )
    failed_brands = _publish_brands(pending_brands, reports, run_time, output_dir)
    manifests = read_manifests(spark, output_dir, run_time).join(
        brands, "brand_id", "left_semi"
    )
    results = manifests.withColumn("status", F.lit(SUCCESS)).unionByName(
        explode_reports(failed_brands), allowMissingColumns=True
    )
    key_columns = list(MANIFEST_COLUMNS)[:3]
    value_columns = list(MANIFEST_COLUMNS)[3:]
    return results.select(*key_columns, "status", *value_columns)
