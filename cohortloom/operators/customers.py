"""Customer summaries and first purchases.

A customer's lines are ordered by day, then by title descending with nulls last, then by input position. The first
order id, day and product are the first non-null values in that order, each selected independently.

Lines are never shuffled or windowed by customer because of skew: one email, such as a shop's point-of-sale address,
can account for a large share of all lines. They are aggregated into *summaries* instead: sums, minima and maxima,
which Spark partially aggregates before the shuffle and which can be merged with later summaries. When a summary
contains strings, such as the first order id, Spark sorts each input split by customer to compute it.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortloom.functions.caching import built_once
from cohortloom.functions.days import month_number, timestamp_ntz_literal
from cohortloom.operators.cleaning import is_identified
from cohortloom.operators.running import before, overall, with_running_aggregates
from cohortloom.schema import CUSTOMER_COLUMNS, CUSTOMER_KEY, OFFSET

FIRST_PURCHASE_COLUMNS = ("first_order_id", "first_purchase_day", "first_product")
# Summary columns used to derive the first purchase.
FIRST_PURCHASE_STATE_COLUMNS = ("first_day", "leading_order", "leading_title")


def _reverse_day_key() -> Column:
    return (timestamp_ntz_literal(datetime(1970, 1, 1)) - F.col("day")).alias(
        "earliness"
    )


def first_value_candidate(column: str) -> Column:
    """Build a struct whose maximum has the column's first non-null value, in purchase order, in its ``value`` field."""
    upload_key = F.bitwise_not("upload_seq").alias("upload")
    row_key = F.bitwise_not("row_seq").alias("row")
    value = F.col(column)
    return F.when(
        value.isNotNull(),
        F.struct(
            _reverse_day_key(),
            "product_title",
            upload_key,
            row_key,
            value.alias("value"),
        ),
    )


@built_once
def _measures() -> dict[str, tuple[Callable[[Column | str], Column], Column]]:
    """Map each summary column to its aggregate function and per-line input expression."""
    day = F.col("day")
    order_id = F.col("order_id")
    title = F.col("product_title")
    return {
        "first_day": (F.min, day),
        "last_day": (F.max, day),
        "leading_order": (F.max, first_value_candidate("order_id")),
        "leading_title": (
            F.max,
            F.when(
                title.isNotNull(), F.struct(_reverse_day_key(), title.alias("value"))
            ),
        ),
        "least_order_id": (F.min, order_id),
        "greatest_order_id": (F.max, order_id),
        "lacks_order_id": (F.max, order_id.isNull()),
        "n_lines": (F.sum, F.lit(1)),
        "total_sales": (F.sum, F.coalesce("total_sales", F.lit(0))),
    }


def summarize(
    lines: DataFrame, *by: Column | str, extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate clean lines into one summary per customer and ``by`` value, including any ``extra`` aggregates.

    A brand's anonymous lines are grouped under a null email. Spark prunes any aggregates that are not used.
    """
    aggregates = [
        agg_func(value).alias(name) for name, (agg_func, value) in _measures().items()
    ]
    return lines.groupBy(*CUSTOMER_KEY, *by).agg(*aggregates, *extra)


def merge_summaries(
    summaries: DataFrame, *by: str, extra: Sequence[Column] = ()
) -> DataFrame:
    """Merge summaries of disjoint sets of lines into one summary per customer and ``by`` value."""
    input_cols = summaries.columns
    aggregates = [
        agg_func(name).alias(name)
        for name, (agg_func, _) in _measures().items()
        if name in input_cols
    ]
    return summaries.groupBy(*CUSTOMER_KEY, *by).agg(*aggregates, *extra)


@built_once
def first_purchase_columns() -> list[Column]:
    """Return the expressions that extract the first purchase from a summary."""
    values = (
        F.col("leading_order.value"),
        F.col("first_day"),
        F.col("leading_title.value"),
    )
    return [value.alias(name) for value, name in zip(values, FIRST_PURCHASE_COLUMNS)]


@built_once
def has_repeat() -> Column:
    """Check whether a summary includes a line whose order id is null or differs from ``first_order_id``. Never null."""
    first_id = F.col("first_order_id")
    only_first_order = first_id.eqNullSafe(
        F.col("least_order_id")
    ) & first_id.eqNullSafe(F.col("greatest_order_id"))
    return F.col("lacks_order_id") | ~only_first_order


def first_purchases(lines: DataFrame) -> DataFrame:
    """Return one row per customer with their first order id, day and product, without imputation."""
    return summarize(lines.where(is_identified())).select(
        *CUSTOMER_COLUMNS, *first_purchase_columns()
    )


def customer_window(*by: str) -> WindowSpec:
    """Return a window partitioned by customer. Use only on tables with one row per customer and day or month."""
    return Window.partitionBy(*CUSTOMER_KEY, *by)


@built_once
def _first_purchase_exprs(*by: str) -> dict[str, Column]:
    window = customer_window(*by)
    values = (
        F.max("leading_order").over(window)["value"],
        F.min("first_day").over(window),
        F.max("leading_title").over(window)["value"],
    )
    return dict(zip(FIRST_PURCHASE_COLUMNS, values))


def with_first_purchase(summaries: DataFrame, *by: str) -> DataFrame:
    """Add the customer's first-purchase columns and ``has_repeat`` to daily or monthly summaries."""
    return summaries.withColumns(_first_purchase_exprs(*by)).withColumn(
        "has_repeat", has_repeat()
    )


def monthly_summaries(lines: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Return one summary per customer and calendar ``month``."""
    return summarize(lines, month_number("day").alias("month"), extra=extra)


def with_offsets(summaries: DataFrame, *by: str) -> DataFrame:
    """Add the first purchase, ``has_repeat``, ``first_month`` and the month offset to monthly summaries.

    Each ``by`` value is treated as a separate customer history.
    """
    enriched = with_first_purchase(summaries, *by).withColumn(
        "first_month", month_number("first_purchase_day")
    )
    return enriched.withColumn(OFFSET, F.col("month") - F.col("first_month"))


def customer_months(lines: DataFrame) -> DataFrame:
    """Return one row per customer and month with at least one line. Most metrics are aggregated from this table."""
    return with_offsets(monthly_summaries(lines.where(is_identified())))


def impute_first_products(customers: DataFrame, is_stored: bool = False) -> DataFrame:
    """Impute a null ``first_product`` by forward fill, then backward fill, as the standard product reports do.

    The donor is the brand's nearest preceding customer in email order with a non-null product, or else the nearest
    following one. Adds ``donor_email`` and ``source`` (``own``, ``earlier``, ``later`` or ``none``).
    """
    product = F.col("first_product")
    candidate = F.when(product.isNotNull(), F.struct("customer_email", product))
    donor_aggs = {
        "earlier": before(F.max, candidate),
        "foremost": overall(F.min, candidate),
    }
    with_donors = with_running_aggregates(
        customers, ["brand_id"], ["customer_email"], is_stored, **donor_aggs
    )
    donor = F.when(product.isNull(), F.coalesce("earlier", "foremost"))
    source = (
        F.when(product.isNotNull(), "own")
        .when(F.col("earlier").isNotNull(), "earlier")
        .when(F.col("foremost").isNotNull(), "later")
        .otherwise("none")
    )
    imputed_cols = {
        "first_product": F.coalesce(product, donor["first_product"]),
        "source": source,
        "donor_email": donor["customer_email"],
    }
    return with_donors.withColumns(imputed_cols).drop(*donor_aggs)


def with_imputed_products(stored_months: DataFrame) -> DataFrame:
    """Impute missing first products in a stored customer-month table. Only one month per donor is shuffled."""
    is_product_missing = F.col("first_product").isNull()
    imputation_input = stored_months.where(is_product_missing | (F.col(OFFSET) == 0))
    imputed = impute_first_products(imputation_input, is_stored=True).where(
        F.col("source") != "own"
    )
    return stored_months.where(~is_product_missing).unionByName(
        imputed.select(stored_months.columns)
    )
