"""Validation, profiling and revenue reconciliation for raw lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.days import date_of
from cohortloom.functions.values import cast_to_doubles, null_if_missing, sum_or_zero
from cohortloom.operators.cleaning import is_clean, is_empty, is_identified, parse_lines
from cohortloom.schema import (
    BY_MONTH,
    BY_PRODUCT,
    EXPORT_KEY,
    POSITION_COLUMNS,
    REQUIRED_COLUMNS,
)
from cohortloom.storage.folders import materialize


class RevenueReconciliationError(ValueError):
    """Raised when a brand's reported revenue does not match the total expected from its raw lines."""


def find_invalid_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the raw lines whose sales are excluded from the reports.

    Each row has its original values, all failure ``reasons`` and a ``dropped`` flag set if cleaning removes it.
    """

    def has_raw_value(name: str) -> Column:
        return null_if_missing(F.col("stored")[name]).isNotNull()

    failure_conditions = {
        "empty_line": is_empty(),
        "missing_day": ~has_raw_value("day"),
        "invalid_day": has_raw_value("day") & F.col("day").isNull(),
        "invalid_amount": has_raw_value("total_sales") & F.col("total_sales").isNull(),
        "anonymous": ~is_identified(),
    }
    reasons = F.array_compact(
        F.array(
            *[
                F.when(condition, reason)
                for reason, condition in failure_conditions.items()
            ]
        )
    )
    return (
        parse_lines(raw_lines.withColumn("stored", F.struct(*REQUIRED_COLUMNS)))
        .where(F.greatest(*failure_conditions.values()))
        .select(
            *POSITION_COLUMNS,
            "brand_id",
            "stored.*",
            reasons.alias("reasons"),
            (~is_clean()).alias("dropped"),
        )
    )


def profile_exports(raw_lines: DataFrame, *group_columns: str) -> DataFrame:
    """Profile row counts, missing and invalid values and clean-line statistics by export and ``group_columns``."""

    def count_nulls(name: str) -> Column:
        return F.count_if(F.col(name).isNull())

    def when_clean(value: Column) -> Column:
        return F.when(is_clean(), value)

    return (
        parse_lines(raw_lines)
        .groupBy(*EXPORT_KEY, *group_columns)
        .agg(
            F.count("*").alias("n_lines"),
            count_nulls("order_id").alias("missing_order_ids"),
            count_nulls("customer_email").alias("missing_emails"),
            count_nulls("product_title").alias("missing_titles"),
            count_nulls("day").alias("bad_days"),
            count_nulls("total_sales").alias("bad_amounts"),
            F.count_if(is_clean()).alias("n_clean"),
            F.count_distinct(when_clean(F.col("customer_email"))).alias("customers"),
            F.min(when_clean(date_of("day"))).alias("first_date"),
            F.max(when_clean(date_of("day"))).alias("last_date"),
            sum_or_zero(when_clean(F.col("total_sales")))
            .cast("double")
            .alias("total_sales"),
        )
    )


def reconcile(raw_lines: DataFrame, cells: DataFrame) -> DataFrame:
    """Reconcile each brand's raw revenue against ``cells``, which must contain exact amounts.

    Raise ``RevenueReconciliationError`` if reported revenue differs from raw revenue less undated and anonymous sales.
    """
    line_status = (
        F.when(is_empty(), "empty")
        .when(F.col("day").isNull(), "undated")
        .when(~is_identified(), "anonymous")
        .otherwise("reported")
    )

    def sum_sales_where(column: str, value: str) -> Column:
        return sum_or_zero(F.when(F.col(column) == value, F.col("total_sales")))

    line_counts = {
        f"{status}_lines": F.count_if(F.col("fate") == status)
        for status in ("empty", "undated", "anonymous", "reported")
    }
    excluded_sales = {
        f"{status}_sales": sum_sales_where("fate", status)
        for status in ("undated", "anonymous")
    }
    raw_aggregates = {
        "raw_lines": F.count("*"),
        **line_counts,
        "raw_sales": sum_or_zero("total_sales"),
        **excluded_sales,
    }
    reported_sales = {
        "month_report_sales": sum_sales_where("cohort_type", BY_MONTH),
        "product_report_sales": sum_sales_where("cohort_type", BY_PRODUCT),
    }

    def aggregate_by_brand(df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
        return df.groupBy("brand_id").agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )

    reconciliation = materialize(
        aggregate_by_brand(
            parse_lines(raw_lines).withColumn("fate", line_status), raw_aggregates
        )
        .join(aggregate_by_brand(cells, reported_sales), "brand_id", "left")
        .withColumns({name: F.coalesce(name, F.lit(0)) for name in reported_sales})
    )
    expected_sales = (
        F.col("raw_sales") - F.col("undated_sales") - F.col("anonymous_sales")
    )
    mismatch = reconciliation.where(
        F.greatest(*[F.col(name) != expected_sales for name in reported_sales])
    ).first()
    if mismatch:
        raise RevenueReconciliationError(
            f"Revenue does not balance: {mismatch.asDict()}"
        )
    return reconciliation.select(
        "brand_id",
        "raw_lines",
        *line_counts,
        *cast_to_doubles("raw_sales", *excluded_sales, *reported_sales),
    )
