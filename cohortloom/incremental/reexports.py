"""Deduplicate re-exported orders, keeping the latest version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.days import date_of, month_number
from cohortloom.operators.lookup import MIN_HOT_KEY_ROWS, lookup, rows_per_key
from cohortloom.schema import POSITION_COLUMNS, REQUIRED_COLUMNS
from cohortloom.session import shuffle_partitions
from cohortloom.storage.tables import StoredTable

# The key includes the date so that a later refund does not overwrite the original sale.
_MERGE_KEY = ("order_id", "brand_id", "sale_date")
_LINES_PER_RANGE = 1_000


def deduplicate_reexports(lines: DataFrame) -> DataFrame:
    """Keep the most recently ingested clean lines for each order and date, and all lines without an order ID."""
    dated_lines = lines.withColumn("sale_date", date_of("day"))
    version = F.struct("landed_at", "upload_seq")
    row_range_hash = F.hash("upload_seq", F.floor(F.col("row_seq") / _LINES_PER_RANGE))
    latest_versions = (
        dated_lines.where(F.col("order_id").isNotNull())
        # Spark sorts each task's lines for this aggregate, and an input split can hold millions. Partitioning by short
        # row ranges avoids skew regardless of order size and still keeps most orders in one partition.
        .repartition(shuffle_partitions(lines.sparkSession), row_range_hash)
        .groupBy(*_MERGE_KEY)
        .agg(
            F.max(version).alias("latest"),
            F.min(version).alias("earliest"),
            F.count("*").alias("n_lines"),
        )
        # Most orders are exported once and need no lookup. Hot keys are kept anyway so that their lines get salted.
        .where(
            (F.col("latest") != F.col("earliest"))
            | (F.col("n_lines") >= MIN_HOT_KEY_ROWS)
        )
        .select(*_MERGE_KEY, "latest", rows_per_key(F.col("n_lines")))
    )
    joined = lookup(
        dated_lines, latest_versions, _MERGE_KEY, spread_by=POSITION_COLUMNS
    )
    return joined.where(F.col("latest").isNull() | (F.col("latest") == version)).select(
        lines.columns
    )


class MergedLinesTable:
    """A stored table with the latest version of every order. A merge rewrites only the affected quarters."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, shard=F.floor(month_number("day") / 3))

    def merge(self, lines: DataFrame) -> None:
        """Merge clean lines. The operation is idempotent, and batches may arrive in any order."""

        def merge_batch(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
            if stored is not None:
                batch = stored.unionByName(
                    batch.join(stored, list(POSITION_COLUMNS), "left_anti")
                )
            return deduplicate_reexports(batch)

        self.table.merge(
            lines.select(*POSITION_COLUMNS, "brand_id", "landed_at", *REQUIRED_COLUMNS),
            merge_batch,
        )
