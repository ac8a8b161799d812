"""Shared helpers for per-customer lifetime totals and brand end dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.functions.days import date_of, month_number
from cohortloom.operators.cleaning import is_identified
from cohortloom.operators.customers import (
    impute_first_products,
    first_purchase_columns,
    has_repeat,
    summarize,
)
from cohortloom.operators.salting import balanced_join
from cohortloom.schema import CUSTOMER_COLUMNS
from cohortloom.storage.folders import materialize


def get_cohort_members(lines: DataFrame, *measures: str) -> DataFrame:
    """Return one row per customer with their ``first_month`` and observed or imputed ``first_product``.

    ``measures`` selects additional lifetime columns: ``has_repeat`` or summary columns such as ``total_sales``.
    """
    summaries = summarize(lines.where(is_identified())).select(
        "*", *first_purchase_columns()
    )
    totals = summaries.withColumns(
        {"first_month": month_number("first_day"), "has_repeat": has_repeat()}
    )
    columns = [*CUSTOMER_COLUMNS, "first_month", "first_product", *measures]
    return impute_first_products(totals.select(columns)).select(columns)


def with_end_date(rows: DataFrame) -> DataFrame:
    """Add ``end_date``, the date of the latest ``last_day`` for each brand.

    Anonymous lines can determine the end date, so filter them out only after calling this function.
    """
    materialized = materialize(rows)
    end_dates = materialize(
        materialized.groupBy("brand_id").agg(
            F.max(date_of("last_day")).alias("end_date")
        )
    )
    return balanced_join(materialized, end_dates, ["brand_id"])


def max_over_brand(column: Column | str) -> Column:
    """Return the maximum of ``column`` per brand.

    Each brand is a single window partition, so use this only on tables whose size is bounded by the date range.
    """
    return F.max(column).over(Window.partitionBy("brand_id"))
