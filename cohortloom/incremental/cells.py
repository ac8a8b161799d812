"""Incrementally maintain stored cohort cells as new lines arrive.

A late-arriving line can move a customer, with all their earlier lines, to another cohort. Each customer's monthly
summaries are therefore stored alongside the cells, so no line is read twice. A batch subtracts its customers' previous
contributions from the cells and adds their current ones, so write volume is roughly the size of the batch.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.days import month_number, timestamp_ntz_literal
from cohortloom.operators.cells import (
    CELL_KEY,
    COHORT_KEY,
    MEASURES,
    with_cumulative_totals,
    cell_totals,
    build_cohort_cells,
    assign_cohorts_to_months,
    with_ratios,
)
from cohortloom.operators.cleaning import is_identified
from cohortloom.operators.customers import (
    impute_first_products,
    customer_months,
    merge_summaries,
    monthly_summaries,
    with_offsets,
)
from cohortloom.schema import (
    BY_MONTH,
    COHORT_TYPES,
    CUSTOMER_COLUMNS,
    CUSTOMER_KEY,
    OFFSET,
)
from cohortloom.storage.folders import materialize, scratch_scope
from cohortloom.storage.tables import KeyedTable, StoredTable

_ADDITIVE_METRICS = ("active_customers", "total_sales", "repeat_purchasers")


def _summarize_batch(lines: DataFrame) -> DataFrame:
    return materialize(
        monthly_summaries(lines.where(is_identified())).drop("last_day", "n_lines")
    )


def _months_table(spark: SparkSession, folder: str) -> StoredTable:
    cluster = F.hash(*CUSTOMER_KEY)
    return StoredTable(
        spark,
        f"{folder}/customer_months",
        lambda df: merge_summaries(df, "month"),
        cluster=cluster,
    )


def _get_customer_history(
    months_table: StoredTable, customers: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the stored monthly summaries for the given customers."""
    return (
        materialize(months_table.lookup(customers, CUSTOMER_KEY))
        if months_table.exists()
        else incoming.limit(0)
    )


def _merge_monthly_summaries(summaries: DataFrame) -> DataFrame:
    # Each customer has few summaries, so one shuffle by customer can serve both the merge and the window.
    return with_offsets(merge_summaries(summaries.repartition(*CUSTOMER_KEY), "month"))


def _sum_cell_metrics(totals: DataFrame, *extra: Column) -> DataFrame:
    sums = totals.groupBy(*CELL_KEY).agg(
        *[F.sum(name).alias(name) for name in _ADDITIVE_METRICS], *extra
    )
    return sums.withColumn("total_sales", F.col("total_sales").cast("decimal(38,4)"))


def _compute_cell_deltas(
    before: DataFrame, after: DataFrame, cohort_types: Sequence[str]
) -> DataFrame:
    """Compute signed cell deltas for replacing the customer months in ``before`` with those in ``after``."""
    old_totals, new_totals = (
        cell_totals(assign_cohorts_to_months(months, cohort_types, borrow=False))
        for months in (before, after)
    )
    return new_totals.unionByName(
        old_totals.withColumns({name: -F.col(name) for name in _ADDITIVE_METRICS})
    )


def _compute_month_cell_deltas(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute month-cohort cell deltas for adding ``incoming`` summaries to their customers' ``history``.

    One shuffle covers the old and new state: each customer has sign -1 for their history alone and +1 for all their
    summaries. Customers with no incoming summaries therefore cancel out.
    """
    combined = history.withColumn("signs", F.lit([-1, 1])).unionByName(
        incoming.withColumn("signs", F.lit([1]))
    )
    signed = combined.repartition(*CUSTOMER_KEY).withColumn("sign", F.explode("signs"))
    months = with_offsets(merge_summaries(signed, "sign", "month"), "sign")
    metrics = F.lit(1), F.col("total_sales"), F.col("has_repeat").cast("int")
    deltas = {
        name: F.when(F.col("sign") > 0, value).otherwise(-value)
        for name, value in zip(_ADDITIVE_METRICS, metrics)
    }
    totals = _sum_cell_metrics(
        assign_cohorts_to_months(months, [BY_MONTH], extra=["sign"]).withColumns(deltas)
    )
    return totals.where(F.greatest(*[F.col(name) != 0 for name in _ADDITIVE_METRICS]))


class CellStore:
    """Stored cells for both cohort types, updated in batches such as nightly exports.

    Any customer can change the first product imputed for adjacent customers. A batch therefore reads one narrow row
    per customer of its brands to find whose product changes. Monthly summaries are read only for those customers and
    the ones in the batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.months = _months_table(spark, folder)
        self.products = KeyedTable(
            spark, f"{folder}/first_products", CUSTOMER_KEY, cluster=F.hash("brand_id")
        )
        self.cells = KeyedTable(
            spark, f"{folder}/cells", CELL_KEY, cluster=F.hash(*COHORT_KEY)
        )

    def apply(self, lines: DataFrame, batch: int) -> None:
        """Insert, update and delete cells for a batch of clean lines. Already applied batches are skipped."""
        # Commit each table before the tables it is derived from, so a retried batch can complete.
        if self.months.has_batch(batch):
            return
        with scratch_scope():
            incoming = _summarize_batch(lines)
            affected = materialize(self._affected(incoming))
            history = _get_customer_history(self.months, affected, incoming)

            def merge_with_product(
                product_column: str, summaries: DataFrame
            ) -> DataFrame:
                # Force a sort-merge join: customer rows compress so well that Spark would broadcast more than fits in memory.
                products = affected.select(
                    *CUSTOMER_COLUMNS, F.col(product_column).alias("first_product")
                ).hint("merge")
                return (
                    _merge_monthly_summaries(summaries)
                    .drop("first_product")
                    .join(products, list(CUSTOMER_KEY))
                )

            before = merge_with_product("old_product", history)
            after = merge_with_product("first_product", history.unionByName(incoming))
            self._update_cells(
                materialize(_compute_cell_deltas(before, after, COHORT_TYPES)), batch
            )
            self.products.upsert(affected.drop("old_product"), batch)
            self.months.append(incoming, batch)

    def _affected(self, incoming: DataFrame) -> DataFrame:
        """Return customers in the batch or whose imputed product changes, with ``old_product`` and ``first_product``."""
        candidates = incoming.select(
            *CUSTOMER_COLUMNS,
            "leading_title",
            F.lit(None).cast("string").alias("first_product"),
            "month",
        )
        if self.products.exists():
            brands = materialize(incoming.select("brand_id").distinct())
            candidates = candidates.unionByName(
                self.products.lookup(brands, ["brand_id"]), allowMissingColumns=True
            )
        extra_aggs = [
            F.max("first_product").alias("old_product"),
            (F.count("month") > 0).alias("has_arrived"),
        ]
        customers = merge_summaries(candidates, extra=extra_aggs).withColumn(
            "first_product", F.col("leading_title.value")
        )
        return (
            impute_first_products(customers)
            .where(
                F.col("has_arrived")
                | ~F.col("first_product").eqNullSafe(F.col("old_product"))
            )
            .select(*CUSTOMER_COLUMNS, "leading_title", "first_product", "old_product")
        )

    def _update_cells(self, deltas: DataFrame, batch: int) -> None:
        if self.cells.exists():
            stored = self.cells.lookup(deltas, COHORT_KEY).select(
                *CELL_KEY, *_ADDITIVE_METRICS, F.struct("*").alias("was")
            )
            totals = _sum_cell_metrics(
                stored.unionByName(deltas, allowMissingColumns=True),
                F.max("was").alias("was"),
            )
            is_changed = F.greatest(
                *[~F.col(name).eqNullSafe(F.col("was")[name]) for name in MEASURES]
            )
            cells = (
                with_cumulative_totals(totals)
                .where(
                    is_changed
                    | (F.col("active_customers") != F.col("was.active_customers"))
                )
                .withColumn(
                    "changed_in_batch",
                    F.when(is_changed, batch).otherwise(F.col("was.changed_in_batch")),
                )
            )
        else:
            cells = with_cumulative_totals(_sum_cell_metrics(deltas)).withColumn(
                "changed_in_batch", F.lit(batch)
            )
        self.cells.upsert(
            cells.drop("was"), batch, is_deleted=F.col("active_customers") == 0
        )

    def read(self) -> DataFrame:
        """Return each cell's current metrics and the last batch that inserted or updated it."""
        return with_ratios(self.cells.read(), "changed_in_batch")


class LiveMonthCells:
    """Month-cohort cells for frequent micro-batches. Each batch appends deltas, which are summed on read."""

    def __init__(self, spark: SparkSession, folder: str):
        self.months = _months_table(spark, folder)
        self.cells = StoredTable(spark, f"{folder}/cells", combine=_sum_cell_metrics)

    def apply(self, lines: DataFrame, batch: int) -> None:
        """Apply a batch of clean lines. Already applied batches are skipped."""
        # Commit the summaries last, so a retried batch still sees their pre-batch state.
        if self.months.has_batch(batch):
            return
        with scratch_scope():
            incoming = _summarize_batch(lines)
            history = (
                self.months.candidates(incoming, CUSTOMER_KEY)
                if self.months.exists()
                else incoming.limit(0)
            )
            self.cells.append(_compute_month_cell_deltas(history, incoming), batch)
            self.months.append(incoming, batch)

    def read(self) -> DataFrame:
        return with_ratios(
            with_cumulative_totals(
                self.cells.read().where(F.col("active_customers") > 0)
            )
        ).drop("cohort_type")


def find_restatements(lines: DataFrame, reported_at: datetime) -> DataFrame:
    """Return month-cohort cells that were closed at ``reported_at`` and later changed by late-arriving lines."""
    measures = ("cohort_size", "total_sales", "repeat_purchasers")
    join_key = ["brand_id", "cohort", OFFSET]

    def build_closed_cells(snapshot: DataFrame, alias: str) -> DataFrame:
        months = customer_months(snapshot).where(
            F.col("month") < month_number(timestamp_ntz_literal(reported_at))
        )
        return build_cohort_cells(months, [BY_MONTH]).select(
            *join_key, F.struct(*measures).alias(alias)
        )

    old = build_closed_cells(
        lines.where(F.col("landed_at") < timestamp_ntz_literal(reported_at)), "old"
    )
    restated = old.join(build_closed_cells(lines, "new"), join_key, "full").where(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    measure_columns = [
        F.col(side)[name]
        .cast("double" if name == "total_sales" else "long")
        .alias(f"{side}_{name}")
        for name in measures
        for side in ("old", "new")
    ]
    return restated.select(*join_key, change_type.alias("change"), *measure_columns)
