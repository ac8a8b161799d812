"""Gap-free lifetime value (LTV) curves: forward-filled, projected and blended across cohorts.

A cohort's age is the number of calendar months from its first month to the month of the brand's last cleaned line.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.analytics.lifetimes import max_over_brand
from cohortloom.functions.values import cast_to_doubles, ratio
from cohortloom.operators.cells import month_cohort, cumulative_window
from cohortloom.operators.cleaning import is_identified
from cohortloom.operators.customers import (
    monthly_summaries,
    customer_window,
    with_offsets,
)
from cohortloom.schema import OFFSET

_COHORT_KEY = ("brand_id", "first_month")
_MONTHLY_METRICS = ("revenue", "repeat_purchasers")


def build_dense_cells(lines: DataFrame, at_least_through: int = 0) -> DataFrame:
    """Return ``revenue``, ``repeat_purchasers`` and cumulative ``spent`` for every offset of each month cohort.

    Offsets run through the cohort's ``age`` or ``at_least_through``, whichever is greater.
    """
    cells = (
        with_offsets(monthly_summaries(lines))
        .groupBy(*_COHORT_KEY, OFFSET, is_identified().alias("identified"))
        .agg(
            F.count("*").alias("customers"),
            F.sum("total_sales").alias("revenue"),
            F.count_if("has_repeat").alias("repeat_purchasers"),
            F.max("month").alias("month"),
        )
        .withColumn("age", max_over_brand("month") - F.col("first_month"))
        .where("identified")
    )
    cohort_window = Window.partitionBy(*_COHORT_KEY).orderBy(OFFSET)
    end_offset = F.coalesce(
        F.lead(OFFSET).over(cohort_window) - 1,
        F.greatest("age", F.lit(at_least_through)),
    )
    intervals = cells.select(
        *_COHORT_KEY,
        "age",
        *_MONTHLY_METRICS,
        F.first("customers").over(cohort_window).alias("cohort_size"),
        F.sum("revenue").over(cohort_window).alias("spent"),
        F.sequence(OFFSET, end_offset).alias("covered"),
    )
    return (
        intervals.select("*", F.posexplode("covered").alias("months_idle", OFFSET))
        .withColumns(
            {
                name: F.when(F.col("months_idle") == 0, F.col(name)).otherwise(0)
                for name in _MONTHLY_METRICS
            }
        )
        .withColumn("cohort", month_cohort())
    )


def forward_fill_ltv(lines: DataFrame) -> DataFrame:
    """Return each month cohort's LTV at every offset through its age, forward-filling months with no order lines."""
    ltv = ratio("spent", "cohort_size").alias("ltv")
    return build_dense_cells(lines).select(
        "brand_id", "cohort", OFFSET, "cohort_size", *cast_to_doubles("revenue"), ltv
    )


def project_ltv(lines: DataFrame, horizon_months: int = 24) -> DataFrame:
    """Project each month cohort's LTV over ``horizon_months`` offsets.

    Offsets beyond a cohort's age use the pooled revenue per customer of the brand's cohorts observed at that offset.
    """
    cells = build_dense_cells(lines, at_least_through=horizon_months - 1).where(
        F.col(OFFSET) < horizon_months
    )
    is_projected = F.col(OFFSET) > F.col("age")
    offset_window = Window.partitionBy("brand_id", OFFSET)
    revenue_per_customer = ratio(
        F.sum("revenue").over(offset_window),
        F.sum(F.when(~is_projected, F.col("cohort_size"))).over(offset_window),
    )
    deltas = cells.withColumn(
        "step", F.coalesce(F.when(is_projected, revenue_per_customer), F.lit(0.0))
    )
    ltv = ratio("spent", "cohort_size") + F.sum("step").over(
        cumulative_window(*_COHORT_KEY)
    )
    return deltas.select(
        "brand_id",
        "cohort",
        OFFSET,
        "cohort_size",
        is_projected.alias("projected"),
        ltv.alias("ltv"),
    )


def compute_blended_ltv(lines: DataFrame) -> DataFrame:
    """Compute mean cumulative spend and its standard error per brand and offset, over customers who have reached it.

    A customer's cumulative spend is constant between active months. These intervals are aggregated by start and end
    before being exploded into offsets, which avoids a row per customer per month. Groups are combined using their
    mean and variance, because raw sums of squares would suffer from catastrophic cancellation.
    """
    window = customer_window().orderBy("month")
    intervals = with_offsets(monthly_summaries(lines)).withColumns(
        {
            "spend": F.sum("total_sales").over(window),
            "until": F.lead(OFFSET).over(window) - 1,
        }
    )
    open_since = F.when(F.col("until").isNull(), F.col("first_month")).alias(
        "open_since"
    )
    interval_stats = (
        intervals.groupBy(
            "brand_id", is_identified().alias("identified"), OFFSET, "until", open_since
        )
        .agg(
            F.count("*").alias("members"),
            F.sum("spend").alias("spend"),
            F.var_pop("spend").alias("variance"),
            F.max("month").alias("month"),
        )
        .withColumn(
            "until", F.coalesce("until", max_over_brand("month") - F.col("open_since"))
        )
        .where("identified")
        .withColumn(OFFSET, F.explode(F.sequence(OFFSET, "until")))
    )
    offset_window = Window.partitionBy("brand_id", OFFSET)
    delta = ratio("spend", "members") - ratio(
        F.sum("spend").over(offset_window), F.sum("members").over(offset_window)
    )
    customer_count = F.sum("members")
    return (
        interval_stats.withColumn(
            "squares", F.col("members") * (F.col("variance") + delta**2)
        )
        .groupBy("brand_id", OFFSET)
        .agg(
            customer_count.alias("customers"),
            ratio(F.sum("spend"), customer_count).alias("ltv"),
            F.sqrt(ratio(F.sum("squares"), customer_count - 1) / customer_count).alias(
                "std_error"
            ),
        )
    )
