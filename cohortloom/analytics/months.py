"""Revenue and customer metrics by brand and calendar month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.analytics.lifetimes import max_over_brand
from cohortloom.functions.days import month_number, month_start
from cohortloom.functions.values import cast_to_doubles, ratio, sum_or_zero
from cohortloom.operators.cleaning import is_identified
from cohortloom.operators.customers import (
    first_purchases,
    monthly_summaries,
    customer_window,
)
from cohortloom.schema import CUSTOMER_COLUMNS


def _purchase_month() -> Column:
    return month_start(F.col("month")).alias("purchase_month")


def compute_revenue_by_purchase_type(lines: DataFrame) -> DataFrame:
    """Split monthly revenue into first-order, repeat and anonymous sales, and add the total from a year earlier."""
    order_key = ["order_id", *CUSTOMER_COLUMNS]
    first_orders = first_purchases(lines).select(
        *CUSTOMER_COLUMNS,
        F.col("first_order_id").alias("order_id"),
        F.lit(True).alias("is_first"),
    )
    # Pre-aggregate by order and month so each join key has at most one row per month.
    sales = lines.groupBy(*order_key, month_number("day").alias("month")).agg(
        F.sum("total_sales").alias("sales")
    )
    sale_type = (
        F.when(~is_identified(), "anonymous")
        .when(F.col("is_first"), "first")
        .otherwise("repeat")
    )
    amounts = {
        f"{name}_sales": F.when(sale_type == name, F.col("sales"))
        for name in ("first", "repeat", "anonymous")
    }
    monthly_sales = (
        sales.join(first_orders, order_key, "left")
        .groupBy("brand_id", "month")
        .agg(
            *[sum_or_zero(col).alias(name) for name, col in amounts.items()],
            sum_or_zero("sales").alias("total_sales"),
        )
    )
    year_ago_window = (
        Window.partitionBy("brand_id").orderBy("month").rangeBetween(-12, -12)
    )
    return monthly_sales.withColumn(
        "total_sales_year_ago", F.first("total_sales").over(year_ago_window)
    ).select(
        "brand_id",
        _purchase_month(),
        *cast_to_doubles(*amounts, "total_sales"),
        ratio("repeat_sales", F.col("first_sales") + F.col("repeat_sales")).alias(
            "repeat_share"
        ),
        *cast_to_doubles("total_sales_year_ago"),
    )


def compute_growth_accounting(lines: DataFrame) -> DataFrame:
    """Count active customers (new, retained and reactivated) and lapsed customers for each brand and month."""
    month = F.col("month")
    identified = is_identified()
    segments = {
        "active_customers": identified,
        "new_customers": identified & F.col("previous").isNull(),
        "retained": identified & (F.col("previous") == month - 1),
    }
    active_months = (
        monthly_summaries(lines)
        .withColumn("previous", F.lag("month").over(customer_window().orderBy("month")))
        .groupBy("brand_id", "month")
        .agg(
            *[F.count_if(condition).alias(name) for name, condition in segments.items()]
        )
        .withColumn("end_month", max_over_brand("month"))
        .where(F.col("active_customers") > 0)
    )
    brand_window = Window.partitionBy("brand_id").orderBy("month")
    all_months = (
        active_months.withColumn(
            "until", F.coalesce(F.lead("month").over(brand_window) - 1, "end_month")
        )
        .select(
            "brand_id",
            *segments,
            F.posexplode(F.sequence("month", "until")).alias("months_idle", "month"),
        )
        .withColumns(
            {
                name: F.when(F.col("months_idle") == 0, F.col(name)).otherwise(0)
                for name in segments
            }
        )
    )
    return all_months.select(
        "brand_id",
        _purchase_month(),
        *segments,
        (F.col("active_customers") - F.col("new_customers") - F.col("retained")).alias(
            "reactivated"
        ),
        (
            F.lag("active_customers", default=0).over(brand_window) - F.col("retained")
        ).alias("lapsed"),
    )
