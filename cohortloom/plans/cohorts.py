"""Jobs that derive customers, cohorts and cohort cells from clean lines."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators.cells import cohort_metrics, metrics_by_first_value
from cohortloom.operators.customers import (
    FIRST_PURCHASE_COLUMNS,
    impute_first_products,
    first_purchases,
)
from cohortloom.operators.enrichment import enrich, label_lines
from cohortloom.schema import (
    BY_MONTH,
    COHORT_TYPES,
    CUSTOMER_COLUMNS,
    OFFSET,
    POSITION_COLUMNS,
    REQUIRED_COLUMNS,
)
from cohortloom.sources.tables import read_clean_lines, read_table
from cohortloom.sources.warehouse import warehouse_lines
from cohortloom.storage.folders import write_table_by_brand
from cohortloom.storage.tables import new_version


def first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's first order, first purchase day and first product."""
    return first_purchases(read_clean_lines(spark, data_dir))


def fill_first_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the first product of customers with no product title from their neighbour in email order."""
    return impute_first_products(
        first_purchase(spark, data_dir).select(*CUSTOMER_COLUMNS, "first_product")
    )


def prepare_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each clean line with its customer's first purchase and the first and repeat purchase flags."""
    flag_cols = ("is_first_purchase", "is_repeat_purchase")
    lines = enrich(read_clean_lines(spark, data_dir))
    return lines.select(
        *POSITION_COLUMNS,
        "brand_id",
        *REQUIRED_COLUMNS,
        *FIRST_PURCHASE_COLUMNS,
        *flag_cols,
        "purchase_month"
    )


def assign_cohorts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write identified lines with their month cohort, product cohort and month offset, partitioned by brand."""
    lines = label_lines(read_clean_lines(spark, data_dir))
    facts = lines.select(
        *POSITION_COLUMNS,
        *CUSTOMER_COLUMNS,
        "day",
        "total_sales",
        "month_cohort",
        "product_cohort",
        OFFSET
    )
    with new_version(spark, output_dir) as version_dir:
        return write_table_by_brand(facts, version_dir)


def cohort_cells(
    spark: SparkSession, data_dir: str, cohort_type: str | None = None
) -> DataFrame:
    """Compute revenue, lifetime value and repeat rate per cohort and offset, for one or both cohort types."""
    return cohort_metrics(
        read_clean_lines(spark, data_dir),
        COHORT_TYPES if cohort_type is None else [cohort_type],
    )


def channel_cohort_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort metrics by each customer's first-purchase channel."""
    return metrics_by_first_value(read_clean_lines(spark, data_dir), "channel")


def warehouse_cohort_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-cohort metrics from a warehouse's ``orders`` and ``lineitem`` tables."""
    lines = warehouse_lines(
        read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "lineitem")
    )
    return cohort_metrics(lines, [BY_MONTH]).drop("brand_id", "cohort_type")
