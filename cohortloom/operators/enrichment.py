"""Enrich sales lines with each customer's first purchase and cohorts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.days import month_label, month_number
from cohortloom.operators.cells import product_cohort
from cohortloom.operators.cleaning import is_identified
from cohortloom.operators.customers import (
    FIRST_PURCHASE_COLUMNS,
    impute_first_products,
    first_purchase_columns,
    summarize,
)
from cohortloom.operators.lookup import lookup, rows_per_key
from cohortloom.schema import CUSTOMER_COLUMNS, CUSTOMER_KEY, OFFSET, POSITION_COLUMNS


def attach_first_purchase(lines: DataFrame, *columns: str) -> DataFrame:
    """Join the requested first-purchase columns to clean lines. They are null for anonymous lines.

    ``first_product`` is imputed for customers who have none.
    """
    customers = summarize(lines.where(is_identified())).select(
        *CUSTOMER_COLUMNS, *first_purchase_columns(), "n_lines"
    )
    customers = customers.select(
        *CUSTOMER_COLUMNS, *columns, rows_per_key(F.col("n_lines"))
    )
    if "first_product" in columns:
        customers = impute_first_products(customers).select(customers.columns)
    return lookup(lines, customers, CUSTOMER_KEY, spread_by=POSITION_COLUMNS)


def with_purchase_flags(lines: DataFrame) -> DataFrame:
    """Flag first-order lines, including later refunds, as first purchases and all other lines as repeat purchases."""
    is_first = F.coalesce(F.col("order_id") == F.col("first_order_id"), F.lit(False))
    return lines.withColumns(
        {"is_first_purchase": is_first, "is_repeat_purchase": ~is_first}
    )


def with_month_cohort(lines: DataFrame) -> DataFrame:
    """Add ``month_cohort`` and the offset in calendar months. For example, January 31 to February 1 is offset 1."""
    first_month = month_number("first_purchase_day")
    return lines.withColumns(
        {
            "month_cohort": month_label(first_month),
            OFFSET: month_number("day") - first_month,
        }
    )


def enrich(lines: DataFrame) -> DataFrame:
    """Add the customer's first purchase, the purchase flags and ``purchase_month`` to every clean line."""
    flagged = with_purchase_flags(attach_first_purchase(lines, *FIRST_PURCHASE_COLUMNS))
    return flagged.withColumn("purchase_month", F.trunc("day", "month"))


def label_lines(lines: DataFrame) -> DataFrame:
    """Return identified lines with their month cohort, product cohort and month offset."""
    enriched = attach_first_purchase(
        lines.where(is_identified()), "first_purchase_day", "first_product"
    )
    return with_month_cohort(enriched).withColumn("product_cohort", product_cohort())
