"""Analytics jobs for cohorts, months, customers, orders and products."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.analytics import (
    baskets,
    cohorts,
    curves,
    customer_value,
    estimates,
    identities,
    months,
    orders,
    products,
    refunds,
)
from cohortloom.sources.tables import read_clean_lines
from cohortloom.storage.folders import write_table
from cohortloom.storage.tables import new_version


def corrected_cohort_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort metrics with exports deduplicated, email variants merged and no product imputation."""
    return cohorts.compute_corrected_metrics(read_clean_lines(spark, data_dir))


def cumulative_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's cumulative repeat purchase rate by month."""
    return cohorts.compute_cumulative_repeat_rates(read_clean_lines(spark, data_dir))


def month_product_cohort_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cohort cube by first month and first product, with subtotals."""
    return cohorts.build_cohort_cube(read_clean_lines(spark, data_dir))


def ltv_curve_carried_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month cohort's lifetime value curve, forward-filling missing months."""
    return curves.forward_fill_ltv(read_clean_lines(spark, data_dir))


def ltv_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the lifetime value of recent month cohorts to 24 months, based on older cohorts' spend."""
    return curves.project_ltv(read_clean_lines(spark, data_dir))


def blended_ltv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each brand's cohorts into one lifetime value curve with its standard error."""
    return curves.compute_blended_ltv(read_clean_lines(spark, data_dir))


def new_vs_repeat_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue into first orders, repeat purchases and anonymous sales."""
    return months.compute_revenue_by_purchase_type(read_clean_lines(spark, data_dir))


def customer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the month-over-month change in active customers."""
    return months.compute_growth_accounting(read_clean_lines(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM) within the brand."""
    return customer_value.compute_rfm_scores(read_clean_lines(spark, data_dir))


def customer_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each brand's revenue by customer value decile."""
    return customer_value.compute_value_deciles(read_clean_lines(spark, data_dir))


def heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find point-of-sale and reseller emails that account for at least 1% of a brand's lines."""
    return customer_value.find_heavy_hitter_emails(read_clean_lines(spark, data_dir))


def cohort_order_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month cohort's value into order frequency, order value and refunds."""
    return orders.compute_order_economics(read_clean_lines(spark, data_dir))


def order_sequence_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer conversion and elapsed time from each order to the next."""
    return orders.compute_order_funnel(read_clean_lines(spark, data_dir))


def second_purchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to second purchase, accounting for right-censored customers."""
    return orders.compute_repeat_survival(read_clean_lines(spark, data_dir))


def top_entry_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each brand's top ten first products by first-year value."""
    return products.rank_entry_products(read_clean_lines(spark, data_dir))


def cross_sell_by_first_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product cohort's subsequent purchases."""
    return products.compute_cross_sell(read_clean_lines(spark, data_dir))


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules, with confidence and lift, for products bought in the same order."""
    return baskets.mine_association_rules(read_clean_lines(spark, data_dir))


def match_refunds_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the sales it reverses, and report amounts with no matching exported sale."""
    return refunds.match_refunds(read_clean_lines(spark, data_dir))


def product_path_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's value from its own orders and the subsequent orders it leads to."""
    return products.compute_discounted_path_values(read_clean_lines(spark, data_dir))


def cross_brand_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure customer overlap for each pair of brands, and which brand acquired the shared customers first."""
    return identities.compute_brand_overlap(read_clean_lines(spark, data_dir))


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve emails linked by spelling variants or a shared order to one customer identity."""
    return identities.resolve_identities(read_clean_lines(spark, data_dir))


def approx_repeat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-cohort sizes and repeat rates for dashboards at minimal cost."""
    return estimates.compute_dashboard_repeat_rates(read_clean_lines(spark, data_dir))


def approx_ltv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer spend quantiles within each cohort."""
    return estimates.estimate_spend_quantiles(read_clean_lines(spark, data_dir))


def sampled_ltv_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate month-cohort lifetime value from a one-in-eight sample of customers."""
    return estimates.estimate_ltv_from_sample(read_clean_lines(spark, data_dir))


def approx_rolling_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly customer sketches and use them to estimate distinct customers over rolling windows."""
    sketches = estimates.build_monthly_sketches(read_clean_lines(spark, data_dir))
    with new_version(spark, output_dir) as version_dir:
        return estimates.estimate_rolling_customers(write_table(sketches, version_dir))
