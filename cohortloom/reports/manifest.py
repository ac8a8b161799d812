"""Build and store the manifest metadata for each report."""

import itertools
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.days import format_run_timestamp, timestamp_ntz_literal
from cohortloom.schema import COHORT_TYPES, REPORT_TYPES
from cohortloom.storage.tables import StoredTable

REPORTS_PER_BUNDLE = len(COHORT_TYPES) * len(REPORT_TYPES)


def explode_reports(rows: DataFrame) -> DataFrame:
    """Explode each row into six, one per ``report_type`` and ``cohort_type``, with ``position`` as delivery order."""
    report_structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(report_type).alias("report_type"),
            F.lit(cohort_type).alias("cohort_type"),
        )
        for position, (cohort_type, report_type) in enumerate(
            itertools.product(COHORT_TYPES, REPORT_TYPES), start=1
        )
    ]
    return rows.select("*", F.inline(F.array(*report_structs)))


def is_known_report() -> Column:
    """Return whether ``report_type`` and ``cohort_type`` identify one of the six reports."""
    return F.col("report_type").isin(*REPORT_TYPES) & F.col("cohort_type").isin(
        *COHORT_TYPES
    )


def file_name() -> Column:
    """Build a report's file name from ``report_type``, ``cohort_type`` and ``run_stamp``."""
    return F.format_string(
        "%s_%s_%s.csv", "report_type", "cohort_type", "run_stamp"
    ).alias("file_name")


def date_ranges(lines: DataFrame) -> DataFrame:
    """Return each brand's first and last date as strings. Includes anonymous lines, which the reports exclude."""
    return lines.groupBy("brand_id").agg(
        F.min("day").cast("date").cast("string").alias("start_date"),
        F.max("day").cast("date").cast("string").alias("end_date"),
    )


def overwrite_run(table: StoredTable, rows: DataFrame, run_time: datetime) -> DataFrame:
    """Overwrite the table's rows for this run time with ``rows``, and return them as stored."""
    run_stamp = format_run_timestamp(timestamp_ntz_literal(run_time))
    run_rows = rows.withColumn("run_stamp", run_stamp)
    table.replace(
        run_rows.unionByName(table.read().where(F.col("run_stamp") != run_stamp))
        if table.exists()
        else run_rows
    )
    return table.read().where(F.col("run_stamp") == run_stamp).drop("run_stamp")


def publish_manifest(
    table: StoredTable, lines: DataFrame, run_time: datetime
) -> DataFrame:
    """Write six manifest rows per brand in the cleaned lines. A rerun with the same run time overwrites them."""
    reports = explode_reports(date_ranges(lines)).withColumn(
        "run_stamp", format_run_timestamp(timestamp_ntz_literal(run_time))
    )
    rows = reports.select(
        "brand_id", "report_type", "cohort_type", "start_date", "end_date", file_name()
    )
    return overwrite_run(table, rows, run_time)
