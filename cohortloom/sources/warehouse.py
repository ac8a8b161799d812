"""Convert warehouse order tables to sales lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.values import AMOUNT_TYPE


def warehouse_lines(
    orders: DataFrame, items: DataFrame, brand_id: str = "warehouse"
) -> DataFrame:
    """Return one cleaned sales line per order that has items, a customer and a date.

    Items are aggregated before the join, so an order of any size joins as one row. The order key is used as
    ``row_seq``, so the smallest key sorts first among a customer's same-day orders. Keys are not cast, because
    the cohort operators only compare them.
    """
    order_totals = items.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.sum(F.col("l_extendedprice").try_cast(AMOUNT_TYPE)).alias("total_sales")
    )
    return (
        orders.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
        .join(order_totals, "o_orderkey")
        .select(
            F.lit(brand_id).alias("brand_id"),
            F.lit(0).cast("long").alias("upload_seq"),
            F.col("o_orderkey").alias("row_seq"),
            F.col("o_orderkey").alias("order_id"),
            F.col("o_orderdate").cast("timestamp_ntz").alias("day"),
            F.col("o_custkey").alias("customer_email"),
            F.lit(None).cast("string").alias("product_title"),
            "total_sales",
        )
    )
