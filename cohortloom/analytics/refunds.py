"""Match refunds to the sales they reverse using FIFO allocation.

For each order and product title, sales form consecutive intervals of the cumulative sales amount, which refunds
consume from the start. The amount consumed needs no iteration: it is the cumulative refund total minus its maximum
excess over cumulative sales so far. Each refund is allocated to the sales whose intervals overlap its own.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.days import date_of
from cohortloom.functions.values import AMOUNT_TYPE
from cohortloom.operators.running import after, before, with_running_aggregates
from cohortloom.operators.salting import balanced_join
from cohortloom.schema import POSITION_COLUMNS
from cohortloom.storage.folders import materialize, scratch_scope

_MATCH_KEY = ["order_id", "brand_id", "title_key"]


def match_refunds(lines: DataFrame) -> DataFrame:
    """Return one row per matched refund and sale, with the allocated ``amount``.

    A refund matches sales with the same order and title on or before its date. Any unmatched remainder gets an extra
    row with null sale columns. Anonymous and duplicate lines are included.
    """
    sales = F.col("total_sales")
    amount = F.col("amount")
    line = F.struct("day", *POSITION_COLUMNS)
    transactions = lines.where(F.col("order_id").isNotNull() & (sales != 0)).select(
        *_MATCH_KEY[:2],
        # Titles are never empty, so the empty string is a safe sentinel for null.
        F.coalesce("product_title", F.lit("")).alias("title_key"),
        date_of("day").alias("date"),
        (sales < 0).alias("is_refund"),
        line.alias("line"),
        F.abs(sales).alias("amount"),
    )
    is_refund = F.col("is_refund")
    with scratch_scope() as persist_result:
        transactions = materialize(transactions)
        refund_keys = materialize(
            transactions.where(is_refund).select(*_MATCH_KEY).distinct()
        )
        totals = {
            "sold": before(F.sum, F.when(~is_refund, amount)),
            "asked": before(F.sum, F.when(is_refund, amount)),
        }
        candidates = balanced_join(transactions, refund_keys, _MATCH_KEY, "semi")
        cumulative = materialize(
            with_running_aggregates(
                candidates, _MATCH_KEY, ["date", "is_refund", "line"], **totals
            )
        )
        excess = F.col("asked") + amount - F.col("sold")
        consumed = F.col("asked") - F.greatest("most_excess", F.lit(0))
        refunds = with_running_aggregates(
            cumulative.where(is_refund),
            _MATCH_KEY,
            ["line"],
            is_stored=True,
            most_excess=before(F.max, excess),
        )
        allocated = F.least(amount, F.col("sold") - consumed)
        intervals = cumulative.where(~is_refund).select(
            *_MATCH_KEY, is_refund, "line", (F.col("sold") + amount).alias("end")
        )
        intervals = intervals.union(
            refunds.where(allocated > 0).select(
                *_MATCH_KEY, is_refund, "line", consumed + allocated
            )
        )
        remainders = refunds.select(
            *_MATCH_KEY,
            F.col("line").alias("refund"),
            (amount - allocated).alias("amount"),
        )
        allocations = (
            _compute_interval_overlaps(intervals)
            .unionByName(remainders, allowMissingColumns=True)
            .where(amount > 0)
        )
        return persist_result(
            allocations.select(
                *[
                    F.col(side)[name].alias(f"{side}_{name}")
                    for side in ("refund", "sale")
                    for name in POSITION_COLUMNS
                ],
                "brand_id",
                "order_id",
                F.nullif("title_key", F.lit("")).alias("product_title"),
                date_of("refund.day").alias("refund_date"),
                amount.cast(AMOUNT_TYPE),
                F.datediff(date_of("refund.day"), date_of("sale.day")).alias(
                    "days_to_refund"
                ),
            )
        )


def _compute_interval_overlaps(intervals: DataFrame) -> DataFrame:
    """Split the intervals at every ``end`` and assign each segment to the next ``sale`` and ``refund`` to end."""
    endpoint = F.struct("end", "line")
    refund = F.when(F.col("is_refund"), endpoint)
    sale = F.when(~F.col("is_refund"), endpoint)
    boundary_aggs = {
        "start": before(F.max, "end"),
        "next_refund": after(F.min, refund),
        "next_sale": after(F.min, sale),
    }
    return (
        with_running_aggregates(
            intervals, _MATCH_KEY, ["end", "is_refund"], **boundary_aggs
        )
        .select(
            *_MATCH_KEY,
            F.coalesce(refund, "next_refund")["line"].alias("refund"),
            F.coalesce(sale, "next_sale")["line"].alias("sale"),
            (F.col("end") - F.zeroifnull("start")).alias("amount"),
        )
        .where(F.col("refund").isNotNull())
    )
