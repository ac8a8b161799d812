"""Cohort cells: one row per cohort and month since first purchase. Every report is derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortloom.functions.caching import built_once
from cohortloom.functions.days import month_label
from cohortloom.functions.values import cast_to_doubles, ratio
from cohortloom.operators.cleaning import is_identified
from cohortloom.operators.customers import (
    first_value_candidate,
    customer_months,
    monthly_summaries,
    customer_window,
    with_imputed_products,
    with_offsets,
)
from cohortloom.schema import (
    BY_MONTH,
    BY_PRODUCT,
    COHORT_TYPES,
    CUSTOMER_COLUMNS,
    OFFSET,
    UNKNOWN_COHORT,
    require_known,
)
from cohortloom.storage.folders import materialize

COHORT_KEY = ("brand_id", "cohort_type", "cohort")
CELL_KEY = (*COHORT_KEY, OFFSET)
# The exact measures of a cell, from which the ratios are derived.
MEASURES = ("cohort_size", "total_sales", "cumulative_total_spent", "repeat_purchasers")


@built_once
def month_cohort() -> Column:
    return month_label(F.col("first_month"))


def product_cohort() -> Column:
    return F.coalesce("first_product", F.lit(UNKNOWN_COHORT))


def cumulative_window(*partition_by: str) -> WindowSpec:
    """Return a window over a cohort's cells up to the current row. Partition size is bounded by the date range."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(OFFSET)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def explode_cohorts(
    customers: DataFrame,
    columns: Sequence[str],
    cohort_types: Sequence[str] = COHORT_TYPES,
) -> DataFrame:
    """Explode each row into one per cohort type, with the brand, ``cohort_type``, ``cohort`` and the given ``columns``.

    Input rows are customers or customer months, with ``first_month`` or ``first_product`` as the cohort types require.
    """
    labels = {BY_MONTH: month_cohort(), BY_PRODUCT: product_cohort()}
    cohorts = [
        F.struct(F.lit(name).alias("cohort_type"), labels[name].alias("cohort"))
        for name in cohort_types
    ]
    return customers.select("brand_id", F.inline(F.array(*cohorts)), *columns)


def assign_cohorts_to_months(
    months: DataFrame,
    cohort_types: Sequence[str] = COHORT_TYPES,
    borrow: bool = True,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Assign cohorts to customer months for ``cell_totals``. First-product imputation runs only for product cohorts."""
    require_known("cohort type", cohort_types, COHORT_TYPES)
    columns = [OFFSET, "total_sales", "has_repeat", *extra]
    if borrow and BY_PRODUCT in cohort_types:
        months = with_imputed_products(
            materialize(
                months.select(
                    *CUSTOMER_COLUMNS, "first_month", "first_product", *columns
                )
            )
        )
    return explode_cohorts(months, columns, cohort_types)


def cell_totals(months: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Aggregate customer months with assigned cohorts into the additive measures of each cell.

    A customer has one row per offset, so no distinct count is needed.
    """
    return months.groupBy(*CELL_KEY).agg(
        F.count("*").alias("active_customers"),
        F.sum("total_sales").alias("total_sales"),
        F.count_if("has_repeat").alias("repeat_purchasers"),
        *extra,
    )


def with_cumulative_totals(totals: DataFrame) -> DataFrame:
    """Add cumulative sales and cohort size. The size is taken from offset 0, where every customer is active."""
    window = cumulative_window(*COHORT_KEY)
    return totals.withColumns(
        {
            "cohort_size": F.first("active_customers").over(window),
            "cumulative_total_spent": F.sum("total_sales").over(window),
        }
    )


def build_cohort_cells(
    months: DataFrame, cohort_types: Sequence[str] = COHORT_TYPES, borrow: bool = True
) -> DataFrame:
    """Aggregate customer months into cohort cells with exact measures."""
    return with_cumulative_totals(
        cell_totals(assign_cohorts_to_months(months, cohort_types, borrow))
    ).select(*CELL_KEY, *MEASURES)


def with_ratios(cells: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Prepare cells for reporting: cast amounts to doubles and add lifetime value and repeat rate."""
    return cells.select(
        *CELL_KEY,
        "cohort_size",
        *cast_to_doubles("total_sales", "cumulative_total_spent"),
        ratio("cumulative_total_spent", "cohort_size").alias(
            "avg_cumulative_total_spent"
        ),
        "repeat_purchasers",
        ratio("repeat_purchasers", "cohort_size").alias("repeat_purchase_rate"),
        *passthrough_columns,
    )


def cohort_metrics(
    lines: DataFrame, cohort_types: Sequence[str] = COHORT_TYPES, borrow: bool = True
) -> DataFrame:
    """Compute revenue, lifetime value and repeat rate for every cell with at least one clean line.

    Lines are not deduplicated and refunds reduce the totals. If ``borrow`` is set, a customer without any title has
    their first product imputed from a neighbouring customer. An unknown cohort type raises ``ValueError``.
    """
    return with_ratios(build_cohort_cells(customer_months(lines), cohort_types, borrow))


def metrics_by_first_value(lines: DataFrame, column: str) -> DataFrame:
    """Compute cohort metrics by each customer's first non-null value of ``column``. Missing values are not imputed."""
    monthly = monthly_summaries(
        lines.where(is_identified()),
        extra=[F.max(first_value_candidate(column)).alias("leading")],
    )
    cohort = F.coalesce(
        F.max("leading").over(customer_window())["value"].cast("string"),
        F.lit(UNKNOWN_COHORT),
    )
    cohort_months = with_offsets(monthly).withColumns(
        {"cohort_type": F.lit(column), "cohort": cohort}
    )
    return with_ratios(with_cumulative_totals(cell_totals(cohort_months))).drop(
        "cohort_type"
    )
