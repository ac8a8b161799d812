"""Additional metrics for month and product cohorts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.analytics.lifetimes import get_cohort_members
from cohortloom.functions.values import cast_to_doubles, normalize_email, ratio
from cohortloom.incremental.reexports import deduplicate_reexports
from cohortloom.operators.cells import (
    CELL_KEY,
    COHORT_KEY,
    with_cumulative_totals,
    cell_totals,
    cohort_metrics,
    month_cohort,
    assign_cohorts_to_months,
    product_cohort,
    cumulative_window,
)
from cohortloom.operators.customers import customer_months, customer_window
from cohortloom.schema import OFFSET


def compute_corrected_metrics(lines: DataFrame) -> DataFrame:
    """Compute cohort metrics with re-exports deduplicated, emails normalized and no first-product imputation."""
    normalized_email = F.nullif(normalize_email(F.col("customer_email")), F.lit(""))
    return cohort_metrics(
        deduplicate_reexports(lines).withColumn("customer_email", normalized_email),
        borrow=False,
    )


def compute_cumulative_repeat_rates(lines: DataFrame) -> DataFrame:
    """Compute the number of first-time repeat customers and the cumulative repeat rate for each cohort cell."""
    first_repeat_offset = F.min(F.when(F.col("has_repeat"), F.col(OFFSET))).over(
        customer_window()
    )
    months = customer_months(lines).withColumn(
        "converts", F.col(OFFSET) == first_repeat_offset
    )
    cohort_months = assign_cohorts_to_months(months, extra=["converts"])
    cells = with_cumulative_totals(
        cell_totals(
            cohort_months, extra=[F.count_if("converts").alias("new_repeaters")]
        )
    )
    return cells.select(
        *CELL_KEY,
        "cohort_size",
        "new_repeaters",
        F.sum("new_repeaters")
        .over(cumulative_window(*COHORT_KEY))
        .alias("repeaters_to_date"),
    ).withColumn("cumulative_rate", ratio("repeaters_to_date", "cohort_size"))


def build_cohort_cube(lines: DataFrame) -> DataFrame:
    """Aggregate lifetime totals by first month and first product, by each separately, and for the whole brand."""
    customers = get_cohort_members(lines, "has_repeat", "total_sales").withColumns(
        {"month_cohort": month_cohort(), "product_cohort": product_cohort()}
    )
    grouping_sets = {
        "month_product": ["brand_id", "month_cohort", "product_cohort"],
        "month": ["brand_id", "month_cohort"],
        "product": ["brand_id", "product_cohort"],
        "brand": ["brand_id"],
    }
    cube = customers.groupingSets(
        list(grouping_sets.values()), *grouping_sets["month_product"]
    ).agg(
        F.get(F.lit(list(grouping_sets)), F.grouping_id().cast("int")).alias("level"),
        F.count("*").alias("customers"),
        F.count_if("has_repeat").alias("repeaters"),
        F.sum("total_sales").alias("total_sales"),
    )
    return cube.select(
        "brand_id",
        "level",
        "month_cohort",
        "product_cohort",
        "customers",
        "repeaters",
        *cast_to_doubles("total_sales"),
        ratio("total_sales", "customers").alias("ltv"),
        ratio("repeaters", "customers").alias("repeat_rate"),
    )
