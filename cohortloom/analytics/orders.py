"""Order metrics and time between orders. An order consists of a customer's cleaned lines with the same order ID."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.analytics.lifetimes import max_over_brand
from cohortloom.functions.days import date_of
from cohortloom.functions.values import cast_to_doubles, ratio, sum_or_zero
from cohortloom.operators.cleaning import is_identified
from cohortloom.operators.customers import summarize, with_first_purchase
from cohortloom.operators.enrichment import with_month_cohort
from cohortloom.operators.lookup import lookup, rows_per_key
from cohortloom.operators.running import (
    after,
    before,
    exact_median,
    ranked_values,
    with_running_aggregates,
)
from cohortloom.schema import CUSTOMER_COLUMNS, CUSTOMER_KEY, OFFSET
from cohortloom.storage.folders import materialize


def _aggregate_by_order_id(lines: DataFrame) -> DataFrame:
    amount = F.col("total_sales")
    return (
        lines.where(is_identified())
        .groupBy("order_id", *CUSTOMER_COLUMNS)
        .agg(
            F.min("day").alias("day"),
            sum_or_zero(amount).alias("value"),
            sum_or_zero(F.when(amount < 0, amount)).alias("refunds"),
            F.max("product_title").alias("product_title"),
        )
    )


def customer_orders(lines: DataFrame) -> DataFrame:
    """Return one row per order with its earliest ``day``, exact ``value``, ``refunds`` and max ``product_title``."""
    return _aggregate_by_order_id(lines.where(F.col("order_id").isNotNull()))


def compute_order_economics(lines: DataFrame) -> DataFrame:
    """Compute order and buyer counts, gross sales, refunds, and mean and median order value per month-cohort cell.

    Each order, including any later refunds, is attributed to the offset of its earliest line.
    """
    # Lines with a null order ID belong to no order, but can still determine the customer's first purchase day.
    order_totals = materialize(_aggregate_by_order_id(lines).drop("product_title"))
    first_days = order_totals.groupBy(*CUSTOMER_COLUMNS).agg(
        F.min("day").alias("first_purchase_day"), rows_per_key()
    )
    joined = lookup(
        order_totals.where(F.col("order_id").isNotNull()),
        first_days,
        CUSTOMER_KEY,
        spread_by=["order_id"],
    )
    orders = with_month_cohort(joined).withColumnRenamed("month_cohort", "cohort")
    keys = ["brand_id", "cohort", OFFSET]
    totals = orders.groupBy(*keys).agg(
        F.count("*").alias("orders"),
        F.count_distinct("customer_email").alias("buyers"),
        F.sum(F.col("value") - F.col("refunds")).alias("gross_sales"),
        F.sum("refunds").alias("refunds"),
        ratio(F.sum("value"), F.count("*")).alias("avg_order_value"),
    )
    medians = (
        ranked_values(orders, keys, "value")
        .groupBy(*keys)
        .agg(exact_median("value").alias("median_order_value"))
    )
    return totals.join(medians, keys).select(
        *keys,
        "orders",
        "buyers",
        *cast_to_doubles("gross_sales", "refunds"),
        "avg_order_value",
        "median_order_value"
    )


def compute_order_funnel(lines: DataFrame, order_number_cap: int = 10) -> DataFrame:
    """Compute the continuation rate and median days to the next order per brand and order number.

    Orders numbered ``order_number_cap`` or higher are grouped into a single row.
    """
    sequenced_orders = with_running_aggregates(
        customer_orders(lines).select(*CUSTOMER_COLUMNS, "day", "order_id", "value"),
        CUSTOMER_KEY,
        ["day", "order_id"],
        earlier=before(F.sum, F.lit(1)),
        next_day=after(F.min, "day"),
    )
    step_key = ["brand_id", "order_number"]
    gap_histogram = sequenced_orders.groupBy(
        "brand_id",
        F.least(F.col("earlier") + 1, F.lit(order_number_cap))
        .cast("int")
        .alias("order_number"),
        F.datediff(date_of("next_day"), date_of("day")).alias("days"),
    ).agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("earlier") < order_number_cap).alias("customers"),
        F.count("next_day").alias("equal"),
        F.sum("value").alias("value"),
    )
    # Each funnel step has one row per distinct gap in days, so it is small enough to rank with a plain window.
    window = Window.partitionBy(*step_key)
    ranked = gap_histogram.withColumns(
        {
            "below": F.sum("equal").over(window.orderBy("days")) - F.col("equal"),
            "total": F.sum("equal").over(window),
        }
    )
    return ranked.groupBy(*step_key).agg(
        F.sum("orders").alias("orders"),
        F.sum("customers").alias("customers"),
        ratio(F.sum("equal"), F.sum("orders")).alias("continuation_rate"),
        ratio(F.sum("value"), F.sum("orders")).alias("avg_order_value"),
        exact_median("days").alias("median_days_to_next"),
    )


def compute_repeat_survival(lines: DataFrame) -> DataFrame:
    """Compute each brand's Kaplan-Meier survival curve for days from first purchase to first repeat purchase.

    Customers with no repeat purchase are right-censored at the brand's end date.
    """
    customers = (
        with_first_purchase(summarize(lines, date_of("day").alias("date")))
        .groupBy(*CUSTOMER_COLUMNS)
        .agg(
            F.min("date").alias("first_date"),
            F.min(F.when(F.col("has_repeat"), F.col("date"))).alias("repeat_date"),
            F.max("date").alias("last_date"),
        )
    )
    censored_start_date = F.when(
        F.col("repeat_date").isNull(), F.col("first_date")
    ).alias("waiting_since")
    has_repeated = F.col("waiting_since").isNull()
    durations = (
        customers.groupBy(
            "brand_id",
            is_identified().alias("identified"),
            F.datediff("repeat_date", "first_date").alias("days"),
            censored_start_date,
        )
        .agg(F.count("*").alias("customers"), F.max("last_date").alias("last_date"))
        .withColumn(
            "days",
            F.coalesce(
                "days", F.datediff(max_over_brand("last_date"), "waiting_since")
            ),
        )
        .where("identified")
        .groupBy("brand_id", "days")
        .agg(
            sum_or_zero(F.when(has_repeated, F.col("customers"))).alias("repeated"),
            sum_or_zero(F.when(~has_repeated, F.col("customers"))).alias("censored"),
        )
    )
    brand_window = Window.partitionBy("brand_id")
    at_risk = F.sum(F.col("repeated") + F.col("censored")).over(
        brand_window.orderBy(F.desc("days"))
    )
    survival = F.product(1 - ratio("repeated", "at_risk")).over(
        brand_window.orderBy("days")
    )
    risk_table = durations.withColumn("at_risk", at_risk)
    return risk_table.select(
        "brand_id",
        "days",
        "at_risk",
        "repeated",
        "censored",
        survival.alias("survival"),
    )
