"""Erase the PII of inactive customers while keeping all cohort metrics reproducible.

An address is a (brand, raw email) pair on any line, clean or not. Its ``last_seen`` is the latest sale date among its
lines, falling back to the landing time for unparseable dates. Lines are sharded by the year of ``last_seen``, so
expiry rewrites only the affected years, with no shuffle or temporary files.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.days import timestamp_ntz_literal
from cohortloom.operators.cells import product_cohort
from cohortloom.operators.cleaning import is_clean, is_identified, parse_lines
from cohortloom.operators.customers import (
    impute_first_products,
    first_purchase_columns,
    summarize,
)
from cohortloom.operators.lookup import lookup, rows_per_key
from cohortloom.schema import CUSTOMER_COLUMNS, CUSTOMER_KEY, POSITION_COLUMNS
from cohortloom.storage.folders import freeing_shuffles, scratch_scope
from cohortloom.storage.tables import StoredTable

_ERASED_COLUMNS = ("customer_email", "note", "last_seen")


class RetainedLinesTable:
    """A stored copy of raw export lines with a retention policy for email addresses."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, shard=F.zeroifnull(F.year("last_seen")))

    def store(self, raw_lines: DataFrame) -> None:
        """Initialize the table from raw lines. An existing table is left unchanged, so erased data is never restored."""
        if not self.table.exists():
            with scratch_scope(), freeing_shuffles(raw_lines.sparkSession):
                self.table.replace(_prepare_for_expiry(raw_lines))

    def expire(self, cutoff: datetime, run: int) -> list[str]:
        """Erase the email and note on all lines of addresses last seen before ``cutoff``. This is idempotent.

        Earlier table versions written by this instance are deleted immediately. Versions from other writers are left
        in place and their paths are returned; erasure is complete only once the table's owner has deleted them.
        """
        is_expired = F.coalesce(
            F.col("last_seen") < timestamp_ntz_literal(cutoff), F.lit(False)
        )
        if years := self.table.shards_of(self.table.read().where(is_expired)):
            erased_columns = {
                name: F.when(~is_expired, F.col(name)) for name in _ERASED_COLUMNS
            }
            audit_columns = {
                "expired_in_run": F.when(is_expired, run).otherwise(
                    F.col("expired_in_run")
                )
            }
            self.table.replace(
                self.table.read(years).withColumns(erased_columns | audit_columns),
                shards=years,
            )
        return self.table.purge()

    def read(self) -> DataFrame:
        """Return the lines with ``product_cohort``, plus ``pseudonym`` and ``expired_in_run`` for expired lines."""
        pseudonym = F.when(F.col("expired_in_run").isNotNull(), F.col("pseudonym"))
        return self.table.read().withColumn("pseudonym", pseudonym).drop("last_seen")


def _prepare_for_expiry(raw_lines: DataFrame) -> DataFrame:
    """Enrich the raw lines with the columns that cannot be derived once emails are erased.

    These include the product cohort, since products are imputed in email order. The pseudonym is the position of the
    address's first line, so it is unique per address and independent of the email value.
    """
    lines = parse_lines(raw_lines.withColumn("written", F.struct("*"))).withColumn(
        "is_clean", is_clean()
    )
    identified = lines.where(is_identified()).withColumn(
        "product_title", F.when(is_clean(), F.col("product_title"))
    )
    first_line = F.min(F.struct(*POSITION_COLUMNS))
    extra_aggs = (
        F.max(F.coalesce("day", "landed_at")).alias("last_seen"),
        F.concat_ws(
            ":", F.lit("expired"), *[first_line[name] for name in POSITION_COLUMNS]
        ).alias("pseudonym"),
    )
    *_, first_product = first_purchase_columns()
    address_columns = (*CUSTOMER_COLUMNS, "last_seen", "pseudonym")
    addresses = impute_first_products(
        summarize(identified, extra=extra_aggs).select(
            *address_columns, first_product, "n_lines"
        )
    )
    address_lookup = addresses.select(
        *address_columns,
        product_cohort().alias("cohort"),
        rows_per_key(F.col("n_lines")),
    )
    return lookup(
        lines, address_lookup, CUSTOMER_KEY, spread_by=POSITION_COLUMNS
    ).select(
        "written.*",
        "last_seen",
        "pseudonym",
        F.when(F.col("is_clean"), F.col("cohort")).alias("product_cohort"),
        F.lit(None).cast("int").alias("expired_in_run"),
    )
