"""Jobs that expose each intermediate report step as a table, for tracing a metric back to its source lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.analytics.lifetimes import get_cohort_members
from cohortloom.functions.values import cast_to_doubles
from cohortloom.operators.cells import (
    CELL_KEY,
    COHORT_KEY,
    build_cohort_cells,
    explode_cohorts,
    product_cohort,
)
from cohortloom.operators.cleaning import is_empty, is_identified, parse_lines
from cohortloom.operators.customers import customer_months
from cohortloom.operators.enrichment import (
    attach_first_purchase,
    with_month_cohort,
    with_purchase_flags,
)
from cohortloom.operators.filtering import filter_without_pushdown
from cohortloom.schema import CUSTOMER_COLUMNS, OFFSET, POSITION_COLUMNS
from cohortloom.sources.csv_exports import scan_exports
from cohortloom.sources.tables import (
    read_clean_lines,
    read_export_files,
    read_raw_lines,
)


def _read_lines_with_first_purchase(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    return attach_first_purchase(
        read_clean_lines(spark, data_dir).where(is_identified()), column
    )


def _compute_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_cohort_cells(customer_months(read_clean_lines(spark, data_dir)))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required fields of every record in the readable export files."""
    return scan_exports(read_export_files(spark, data_dir)).records


def coerce_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw and parsed amount."""
    raw_lines = read_raw_lines(spark, data_dir).withColumn(
        "as_written", F.col("total_sales")
    )
    return parse_lines(raw_lines).select(*POSITION_COLUMNS, "as_written", "total_sales")


def parse_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed ``day`` of each line with a valid date."""
    raw_lines = read_raw_lines(spark, data_dir).withColumn("as_written", F.col("day"))
    return filter_without_pushdown(
        parse_lines(raw_lines), F.col("day").isNotNull()
    ).select(*POSITION_COLUMNS, "as_written", "day")


def drop_empty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out lines that have both a zero amount and a missing title."""
    lines = parse_lines(read_raw_lines(spark, data_dir))
    return filter_without_pushdown(lines, ~is_empty()).select(
        *POSITION_COLUMNS, "product_title", "total_sales"
    )


def purchase_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each clean line belongs to its customer's first order."""
    lines = with_purchase_flags(
        attach_first_purchase(read_clean_lines(spark, data_dir), "first_order_id")
    )
    return lines.select(
        *POSITION_COLUMNS,
        "order_id",
        "first_order_id",
        "is_first_purchase",
        "is_repeat_purchase"
    )


def month_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month cohort of each line with an identified customer."""
    lines = with_month_cohort(
        _read_lines_with_first_purchase(spark, data_dir, "first_purchase_day")
    )
    return lines.select(
        *POSITION_COLUMNS,
        *CUSTOMER_COLUMNS,
        "first_purchase_day",
        F.col("month_cohort").alias("cohort")
    )


def product_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product cohort of each line with an identified customer."""
    return _read_lines_with_first_purchase(spark, data_dir, "first_product").select(
        *POSITION_COLUMNS, *CUSTOMER_COLUMNS, product_cohort().alias("cohort")
    )


def month_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar months since first purchase for each line with an identified customer."""
    lines = with_month_cohort(
        _read_lines_with_first_purchase(spark, data_dir, "first_purchase_day")
    )
    return lines.select(*POSITION_COLUMNS, "day", "first_purchase_day", OFFSET)


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's customers."""
    members = explode_cohorts(get_cohort_members(read_clean_lines(spark, data_dir)), [])
    return members.groupBy(*COHORT_KEY).agg(F.count("*").alias("cohort_size"))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue for each cohort cell."""
    return _compute_cells(spark, data_dir).select(
        *CELL_KEY, *cast_to_doubles("total_sales")
    )


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's cumulative revenue by month offset."""
    return _compute_cells(spark, data_dir).select(
        *CELL_KEY, *cast_to_doubles("cumulative_total_spent")
    )


def repeat_purchasers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the repeat purchasers in each cohort cell, omitting cells with none."""
    return (
        _compute_cells(spark, data_dir)
        .where(F.col("repeat_purchasers") > 0)
        .select(*CELL_KEY, "repeat_purchasers")
    )
