"""Entry-product, cross-sell and purchase path analyses. Missing first products are not imputed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.analytics.lifetimes import with_end_date
from cohortloom.analytics.orders import customer_orders
from cohortloom.functions.days import month_number
from cohortloom.functions.values import ratio, sum_or_zero
from cohortloom.operators.cleaning import is_identified
from cohortloom.operators.customers import (
    first_purchase_columns,
    has_repeat,
    merge_summaries,
    monthly_summaries,
    summarize,
    with_offsets,
)
from cohortloom.operators.fixed_point import solve_fixed_point
from cohortloom.operators.lookup import lookup, rows_per_key
from cohortloom.operators.running import after, with_running_aggregates
from cohortloom.operators.salting import balanced_join
from cohortloom.schema import CUSTOMER_COLUMNS, CUSTOMER_KEY, OFFSET
from cohortloom.storage.folders import materialize

_MONTHS_PER_YEAR = 12


def rank_entry_products(
    lines: DataFrame, top_n: int = 10, min_customers: int = 5
) -> DataFrame:
    """Return each brand's ``top_n`` first products by 12-month LTV, using only customers with a complete first year."""
    in_first_year = F.col(OFFSET) < _MONTHS_PER_YEAR
    customers = (
        with_offsets(monthly_summaries(lines))
        .groupBy(*CUSTOMER_COLUMNS, "first_product", "first_month")
        .agg(
            F.sum(F.when(in_first_year, F.col("total_sales"))).alias("sales"),
            F.bool_or(in_first_year & F.col("has_repeat")).alias("repeats"),
            F.max("last_day").alias("last_day"),
        )
    )
    cohorts = customers.groupBy(
        "brand_id",
        F.when(is_identified(), F.col("first_product")).alias("first_product"),
        "first_month",
    ).agg(
        F.count("*").alias("customers"),
        F.sum("sales").alias("sales"),
        F.count_if("repeats").alias("repeaters"),
        F.max("last_day").alias("last_day"),
    )
    products = (
        with_end_date(cohorts)
        .where(
            F.col("first_product").isNotNull()
            & (F.col("first_month") + _MONTHS_PER_YEAR <= month_number("end_date"))
        )
        .groupBy("brand_id", "first_product")
        .agg(*[F.sum(name).alias(name) for name in ("customers", "sales", "repeaters")])
        .where(F.col("customers") >= min_customers)
    )
    # Scale sales to whole numbers before dividing, so equal means produce identical doubles and tie exactly.
    scaled_ltv = ratio(F.col("sales") * 10_000, "customers")
    rank = F.row_number().over(
        Window.partitionBy("brand_id").orderBy(scaled_ltv.desc(), "first_product")
    )
    return products.select(
        "brand_id",
        rank.alias("position"),
        "first_product",
        "customers",
        ratio("sales", "customers").alias("ltv_12m"),
        ratio("repeaters", "customers").alias("repeat_rate_12m"),
    ).where(F.col("position") <= top_n)


def compute_cross_sell(lines: DataFrame) -> DataFrame:
    """Compute attach rates of products paid for in later orders, by first product, with lift over the brand's rate."""
    paid_title = F.when(F.col("total_sales") > 0, F.col("product_title")).alias(
        "next_product"
    )
    titles = materialize(
        summarize(lines.where(is_identified()), paid_title).drop(
            "last_day", "n_lines", "total_sales"
        )
    )
    customers = materialize(
        merge_summaries(titles, extra=[F.count("*").alias("titles")]).select(
            *CUSTOMER_COLUMNS, *first_purchase_columns(), "titles"
        )
    )
    first_orders = customers.select(
        *CUSTOMER_COLUMNS,
        "first_order_id",
        "first_product",
        rows_per_key(F.col("titles")),
    )
    has_first_product = F.col("first_product").isNotNull()
    buyer_counts = materialize(
        lookup(
            titles.where(F.col("next_product").isNotNull()),
            first_orders,
            CUSTOMER_KEY,
            spread_by=["next_product"],
        )
        .where(has_first_product & has_repeat())
        .groupBy("brand_id", "first_product", "next_product")
        .agg(F.count("*").alias("buyers"))
    )
    cohort_sizes = materialize(
        customers.where(has_first_product)
        .groupBy("brand_id", "first_product")
        .agg(F.count("*").alias("cohort_size"))
    )
    all_buyers = buyer_counts.groupBy("brand_id", "next_product").agg(
        F.sum("buyers").alias("all_buyers")
    )
    all_customers = materialize(
        cohort_sizes.groupBy("brand_id").agg(
            F.sum("cohort_size").alias("all_customers")
        )
    )
    base_rates = materialize(
        balanced_join(all_buyers, all_customers, ["brand_id"]).select(
            "brand_id",
            "next_product",
            ratio("all_buyers", "all_customers").alias("base_rate"),
        )
    )
    attach_rate = ratio("buyers", "cohort_size")
    joined = balanced_join(buyer_counts, cohort_sizes, ["brand_id", "first_product"])
    return balanced_join(joined, base_rates, ["brand_id", "next_product"]).select(
        "brand_id",
        "first_product",
        "next_product",
        "cohort_size",
        "buyers",
        attach_rate.alias("attach_rate"),
        (attach_rate / F.col("base_rate")).alias("lift"),
    )


def compute_discounted_path_values(
    lines: DataFrame, discount_factor: float = 0.9
) -> DataFrame:
    """Compute each product's mean order value plus the expected discounted value of subsequent orders.

    Each order is represented by its maximum product title. A customer's orders are modeled as a Markov chain over
    products, and ``path_value`` is that chain's value function.
    """
    orders = (
        customer_orders(lines).where(F.col("product_title").isNotNull()).drop("refunds")
    )
    next_order = after(F.min, F.struct("day", "order_id", "product_title"))
    product_key = ["brand_id", "product_title"]
    transitions = materialize(
        with_running_aggregates(
            orders, CUSTOMER_KEY, ["day", "order_id"], following=next_order
        )
        .groupBy(*product_key, F.col("following.product_title").alias("next_product"))
        .agg(F.count("*").alias("times"), F.sum("value").alias("value"))
    )
    continuation_count = sum_or_zero(
        F.when(F.col("next_product").isNotNull(), F.col("times"))
    )
    products = materialize(
        transitions.groupBy(*product_key).agg(
            F.sum("times").alias("orders"),
            ratio(F.sum("value"), F.sum("times")).alias("avg_order_value"),
            ratio(continuation_count, F.sum("times")).alias("continuation_rate"),
        )
    )
    weights = balanced_join(
        transitions.where(F.col("next_product").isNotNull()), products, product_key
    ).select(*product_key, "next_product", discount_factor * ratio("times", "orders"))
    path_values = solve_fixed_point(
        products.select(*product_key, "avg_order_value").toDF(
            "brand_id", "unknown", "constant"
        ),
        weights.toDF("brand_id", "unknown", "depends_on", "weight"),
    )
    return products.join(path_values.toDF(*product_key, "path_value"), product_key)
