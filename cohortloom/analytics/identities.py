"""Identity resolution within a brand, and customer overlap across brands by email."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.days import date_of, month_label, month_number
from cohortloom.functions.values import normalize_email, ratio, sum_or_zero
from cohortloom.operators.cleaning import is_identified
from cohortloom.operators.components import connected_components
from cohortloom.operators.customers import summarize
from cohortloom.operators.lookup import lookup, rows_per_key
from cohortloom.operators.pairs import member_pairs
from cohortloom.operators.salting import find_hot_keys, salted_join
from cohortloom.schema import CUSTOMER_COLUMNS
from cohortloom.storage.folders import materialize


def resolve_identities(lines: DataFrame) -> DataFrame:
    """Resolve each brand's customers to persons by linking those that share a normalized email or an order.

    Each normalized email is one node. Each email on an order is linked only to that order's minimum email, so the
    number of edges is bounded by the number of (order, email) pairs.
    """
    customer_orders = materialize(
        summarize(lines.where(is_identified()), "order_id").select(
            *CUSTOMER_COLUMNS,
            "order_id",
            "first_day",
            normalize_email(F.col("customer_email")).alias("node"),
        )
    )
    order_key = ["order_id", "brand_id"]
    orders_with_id = customer_orders.where(F.col("order_id").isNotNull())
    shared_orders = materialize(
        orders_with_id.groupBy(*order_key)
        .agg(
            F.min("node").alias("left"),
            F.max("node").alias("greatest"),
            F.count("*").alias("count"),
        )
        .where(F.col("left") != F.col("greatest"))
    )
    order_emails = orders_with_id.select(*order_key, F.col("node").alias("right"))
    edges = salted_join(
        order_emails, shared_orders, order_key, find_hot_keys(shared_orders, order_key)
    )
    customers = materialize(
        customer_orders.groupBy(*CUSTOMER_COLUMNS, "node")
        .agg(month_number(F.min("first_day")).alias("own_month"))
        .join(connected_components(edges, ["brand_id"]), ["brand_id", "node"], "left")
        .select(
            *CUSTOMER_COLUMNS,
            "own_month",
            F.coalesce("component", "node").alias("person"),
        )
    )
    person_key = ["person", "brand_id"]
    persons = customers.groupBy(*person_key).agg(
        F.min("customer_email").alias("person_email"),
        F.count("*").alias("n_addresses"),
        F.min("own_month").alias("person_month"),
        rows_per_key(),
    )
    return lookup(customers, persons, person_key, spread_by=["customer_email"]).select(
        *CUSTOMER_COLUMNS,
        "person_email",
        "n_addresses",
        month_label(F.col("own_month")).alias("own_cohort"),
        month_label(F.col("person_month")).alias("person_cohort"),
    )


def compute_brand_overlap(lines: DataFrame) -> DataFrame:
    """Count the emails shared by each pair of brands, broken down by which brand acquired them first.

    Each email is reduced to its brands, ranked by first purchase date. Emails with the same acquisition path are
    aggregated, so only distinct paths are exploded into brand pairs.
    """

    def with_acquisition_rank(acquisition: Column) -> Column:
        earlier = F.filter("visits", lambda other: other["date"] < acquisition["date"])
        return F.struct(
            acquisition["brand_id"].alias("brand_id"),
            F.array_size(earlier).alias("turn"),
        )

    acquisition_paths = materialize(
        summarize(lines.where(is_identified()))
        .groupBy("customer_email")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("brand_id", date_of("first_day").alias("date")))
            ).alias("visits")
        )
        .groupBy(F.transform("visits", with_acquisition_rank).alias("route"))
        .agg(F.count("*").alias("emails"))
    )
    brand_sizes = (
        acquisition_paths.select("emails", F.inline("route"))
        .groupBy("brand_id")
        .agg(F.sum("emails"))
    )
    rank_a = F.col("left.turn")
    rank_b = F.col("right.turn")
    outcomes = {
        "a_first": rank_a < rank_b,
        "b_first": rank_a > rank_b,
        "same_date": rank_a == rank_b,
    }
    brand_pairs = (
        member_pairs(acquisition_paths, "route")
        .groupBy(
            F.col("left.brand_id").alias("brand_a"),
            F.col("right.brand_id").alias("brand_b"),
        )
        .agg(
            F.sum("emails").alias("shared_customers"),
            *[
                sum_or_zero(F.when(condition, F.col("emails"))).alias(name)
                for name, condition in outcomes.items()
            ],
        )
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared_customers")
    return (
        brand_pairs.join(brand_sizes.toDF("brand_a", "size_a"), "brand_a")
        .join(brand_sizes.toDF("brand_b", "size_b"), "brand_b")
        .select(
            "brand_a",
            "brand_b",
            "shared_customers",
            *outcomes,
            ratio("shared_customers", union_size).alias("jaccard"),
        )
    )
