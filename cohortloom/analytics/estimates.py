"""Lower-cost metrics for very large brands, using sketches, approximate quantiles and sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.analytics.lifetimes import get_cohort_members
from cohortloom.functions.days import month_number
from cohortloom.functions.values import ratio
from cohortloom.operators.cells import COHORT_KEY, cohort_metrics, explode_cohorts
from cohortloom.operators.cleaning import is_identified
from cohortloom.schema import BY_MONTH, OFFSET

# 2^14 registers give a standard error of 0.8% in about 8 kB.
_HLL_LG_CONFIG_K = 14
_WINDOW_START_OFFSETS = {
    "customers_1m": 0,
    "customers_3m": -2,
    "customers_12m": -11,
    "customers_to_date": Window.unboundedPreceding,
}
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Matching 2 of the 16 possible leading hex digits of the hash samples 1/8 of customers.
_SAMPLED_DIGITS = ("0", "1")
_SAMPLE_FACTOR = 8


def compute_dashboard_repeat_rates(lines: DataFrame) -> DataFrame:
    """Compute month-cohort sizes and repeat rates only, without revenue or product cohorts.

    Distinguishing repeat orders from first orders already requires one row per customer and month. Counting those
    rows is cheaper than sketching them, so the results are exact.
    """
    metrics = cohort_metrics(lines, [BY_MONTH])
    return metrics.select(
        "brand_id",
        "cohort",
        OFFSET,
        "cohort_size",
        "repeat_purchasers",
        "repeat_purchase_rate",
    )


def build_monthly_sketches(lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of customer emails per brand and month. Only the sketches are shuffled."""
    return (
        lines.where(is_identified())
        .groupBy("brand_id", F.trunc("day", "month").alias("purchase_month"))
        .agg(F.hll_sketch_agg("customer_email", _HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_rolling_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers over the trailing 1, 3 and 12 months and to date by merging monthly sketches."""
    brand_window = Window.partitionBy("brand_id").orderBy(
        month_number("purchase_month")
    )
    merged_sketches = {
        name: F.hll_union_agg("sketch").over(
            brand_window.rangeBetween(start_offset, Window.currentRow)
        )
        for name, start_offset in _WINDOW_START_OFFSETS.items()
    }
    estimates = [
        F.hll_sketch_estimate(sketch).alias(name)
        for name, sketch in merged_sketches.items()
    ]
    return sketches.select("brand_id", "purchase_month", *estimates)


def estimate_spend_quantiles(lines: DataFrame) -> DataFrame:
    """Return each cohort's exact size and mean spend, with approximate quantiles of customer spend."""
    quantiles = F.percentile_approx(
        F.col("total_sales").cast("double"),
        list(_QUANTILES.values()),
        _QUANTILE_ACCURACY,
    )
    return (
        explode_cohorts(get_cohort_members(lines, "total_sales"), ["total_sales"])
        .groupBy(*COHORT_KEY)
        .agg(
            F.count("*").alias("cohort_size"),
            ratio(F.sum("total_sales"), F.count("*")).alias("mean_spend"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def estimate_ltv_from_sample(lines: DataFrame) -> DataFrame:
    """Estimate month-cohort lifetime value from a 1/8 sample of customers.

    Sampling depends only on the email hash, so it is deterministic and keeps each sampled customer's full history.
    """
    is_sampled = F.substring(F.sha2("customer_email", 256), 1, 1).isin(*_SAMPLED_DIGITS)
    return cohort_metrics(lines.where(is_sampled), [BY_MONTH]).select(
        "brand_id",
        "cohort",
        OFFSET,
        F.col("cohort_size").alias("sampled_customers"),
        (F.col("cohort_size") * _SAMPLE_FACTOR).alias("estimated_cohort_size"),
        (F.col("total_sales") * _SAMPLE_FACTOR).alias("estimated_revenue"),
        F.col("avg_cumulative_total_spent").alias("ltv"),
    )
