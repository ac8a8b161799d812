"""Streaming jobs for export files and sales lines.

Exports can arrive years late and must still be processed, so none of these jobs uses a watermark. Each returns the
streaming query and the table it maintains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortloom.functions.days import date_of
from cohortloom.functions.values import sum_or_zero
from cohortloom.incremental.cells import LiveMonthCells
from cohortloom.operators.cleaning import clean, is_identified
from cohortloom.operators.customers import first_purchase_columns, summarize
from cohortloom.schema import CUSTOMER_COLUMNS, CUSTOMER_KEY, REQUIRED_COLUMNS
from cohortloom.sources.csv_exports import is_readable, scan_exports
from cohortloom.storage.tables import KeyedTable, StoredTable
from cohortloom.streaming.runtime import (
    HIGH_CARDINALITY_SETTINGS,
    deduplicate_stream,
    start,
)

LATE_AFTER_DAYS = 30


def ingest_files(
    files: DataFrame, folder: str, interval: str | None = None
) -> tuple[StreamingQuery, StoredTable]:
    """Append each incoming file's cleaned lines to ``lines``, and record unreadable files in ``quarantine``."""
    lines = StoredTable(files.sparkSession, f"{folder}/lines")
    quarantine = StoredTable(files.sparkSession, f"{folder}/quarantine")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        scan = scan_exports(batch_df)
        quarantine.append(
            scan.files.where(~is_readable()).select("url", "status"), batch_id
        )
        lines.append(clean(scan.records), batch_id)

    return (
        start(files.select("url", "content"), ingest_batch, lines, folder, interval),
        lines,
    )


def track_customers(
    lines: DataFrame, folder: str, interval: str | None = None
) -> tuple[StreamingQuery, StoredTable]:
    """Upsert each customer's first purchase, last purchase day and cumulative spend into ``customers``."""
    table = KeyedTable(lines.sparkSession, f"{folder}/customers", CUSTOMER_KEY)
    updates = summarize(lines.where(is_identified())).select(
        *CUSTOMER_COLUMNS,
        *first_purchase_columns(),
        F.col("last_day").alias("last_purchase_day"),
        "n_lines",
        F.col("total_sales").cast("double").alias("total_spent"),
    )
    return start(updates, table.upsert, table, folder, interval), table


def track_month_cells(
    lines: DataFrame, folder: str, interval: str | None = None
) -> tuple[StreamingQuery, LiveMonthCells]:
    """Maintain monthly cohort metrics in ``cells``, reassigning customers whose earlier purchases arrive late."""
    cells = LiveMonthCells(lines.sparkSession, folder)
    return start(lines, cells.apply, cells.months, folder, interval), cells


def drop_copies(
    lines: DataFrame, folder: str, interval: str | None = None
) -> tuple[StreamingQuery, StoredTable]:
    """Deduplicate cleaned lines by their typed values and append each first occurrence to ``lines``."""
    table = StoredTable(lines.sparkSession, f"{folder}/lines")
    new_lines = deduplicate_stream(lines.select("brand_id", *REQUIRED_COLUMNS))
    return (
        start(
            new_lines, table.append, table, folder, interval, HIGH_CARDINALITY_SETTINGS
        ),
        table,
    )


def track_daily_revenue(
    lines: DataFrame, folder: str, interval: str | None = None
) -> tuple[StreamingQuery, StoredTable]:
    """Upsert totals by brand and sale date into ``daily_revenue``, with subtotals for late-arriving lines."""
    key = ["brand_id", "sale_date"]
    table = KeyedTable(lines.sparkSession, f"{folder}/daily_revenue", key)
    is_late = F.datediff(date_of("landed_at"), "sale_date") > LATE_AFTER_DAYS
    updates = (
        lines.withColumn("sale_date", date_of("day"))
        .groupBy(*key)
        .agg(
            F.count("*").alias("n_lines"),
            sum_or_zero("total_sales").cast("double").alias("total_sales"),
            F.count_if(is_late).alias("late_lines"),
            sum_or_zero(F.when(is_late, F.col("total_sales")))
            .cast("double")
            .alias("late_sales"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return start(updates, table.upsert, table, folder, interval), table
