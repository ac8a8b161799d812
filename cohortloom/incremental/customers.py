"""Maintain the customer table incrementally and build its versioned (SCD Type 2) history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.days import month_label, month_number
from cohortloom.operators.cleaning import is_identified
from cohortloom.operators.customers import (
    FIRST_PURCHASE_STATE_COLUMNS,
    first_purchase_columns,
    merge_summaries,
    customer_window,
    summarize,
)
from cohortloom.operators.running import after, before, with_running_aggregates
from cohortloom.schema import CUSTOMER_COLUMNS, CUSTOMER_KEY
from cohortloom.storage.tables import StoredTable


def _compact_summaries(summaries: DataFrame) -> DataFrame:
    """Compact to at most two summaries per customer: their latest ``batch``, and all earlier ones with a null batch."""
    latest_batch = F.max("batch").over(customer_window())
    return merge_summaries(
        summaries.withColumn(
            "batch", F.when(F.col("batch") == latest_batch, latest_batch)
        ),
        "batch",
    )


class CustomerTable:
    """First purchases stored with their sort keys, so merging does not need to reread earlier lines.

    Each batch appends per-customer summaries of its own lines, which are merged on read or during compaction.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, combine=_compact_summaries)

    def merge(self, lines: DataFrame, batch: int) -> None:
        """Merge clean lines under an increasing batch number. Late-arriving lines can replace any first-purchase field."""
        summaries = summarize(lines.where(is_identified())).withColumn(
            "batch", F.lit(batch).cast("long")
        )
        self.table.append(
            summaries.select(*CUSTOMER_COLUMNS, "batch", *FIRST_PURCHASE_STATE_COLUMNS),
            batch,
        )

    def read(self, batch: int) -> DataFrame:
        """Return each customer's first purchase and the ``change`` made by ``batch``, which must be the latest batch."""

        def prior_value(name: str) -> Column:
            return F.when(~F.col("batch").eqNullSafe(batch), F.col(name))

        prior_order, prior_title = (
            F.max(prior_value(name))["value"]
            for name in ("leading_order", "leading_title")
        )
        prior_state = F.struct(
            prior_order, F.min(prior_value("first_day")), prior_title
        )
        history_aggs = [
            prior_state.alias("was"),
            (F.count(prior_value("first_day")) == 0).alias("is_new"),
        ]
        is_unchanged = F.col("was") == F.struct(*first_purchase_columns())
        change_type = (
            F.when(F.col("is_new"), "inserted")
            .when(is_unchanged, "unchanged")
            .otherwise("updated")
            .alias("change")
        )
        return merge_summaries(self.table.read(), extra=history_aggs).select(
            *CUSTOMER_COLUMNS, *first_purchase_columns(), change_type
        )


def _membership_struct(first_day: Column, leading_title: Column) -> Column:
    cohort = month_label(month_number(first_day))
    return F.struct(
        cohort.alias("month_cohort"), leading_title["value"].alias("first_product")
    )


def build_membership_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history by landing time, with a new version whenever either of a customer's cohorts changes.

    ``valid_to`` is the next version's ``valid_from``, or null for the current version. Products are not imputed.
    """
    summaries = summarize(lines.where(is_identified()), "landed_at")
    with_prior_state = with_running_aggregates(
        summaries.select(*CUSTOMER_COLUMNS, "landed_at", "first_day", "leading_title"),
        CUSTOMER_KEY,
        ["landed_at"],
        known_day=before(F.min, "first_day"),
        known_title=before(F.max, "leading_title"),
    )
    old = _membership_struct(F.col("known_day"), F.col("known_title"))
    new = _membership_struct(
        F.least("known_day", "first_day"), F.greatest("known_title", "leading_title")
    )
    changes = with_prior_state.where(new != old).select(
        *CUSTOMER_COLUMNS, new.alias("state"), F.col("landed_at").alias("valid_from")
    )
    versions = with_running_aggregates(
        changes,
        CUSTOMER_KEY,
        ["valid_from"],
        earlier=before(F.sum, F.lit(1)),
        valid_to=after(F.min, "valid_from"),
    )
    version = (F.col("earlier") + 1).cast("int").alias("version")
    return versions.select(
        *CUSTOMER_COLUMNS, version, "state.*", "valid_from", "valid_to"
    )
