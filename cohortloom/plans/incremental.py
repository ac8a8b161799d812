"""Incremental jobs that load new data into stored tables in batches. Reruns on the same ``output_dir`` resume."""

import warnings
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.days import timestamp_ntz_literal
from cohortloom.incremental.cells import CellStore, find_restatements
from cohortloom.incremental.customers import CustomerTable, build_membership_history
from cohortloom.incremental.landing import LandingZone
from cohortloom.incremental.reexports import MergedLinesTable
from cohortloom.incremental.retention import RetainedLinesTable
from cohortloom.plans.defaults import (
    FIRST_EXPIRY,
    FIRST_LOAD,
    SECOND_EXPIRY,
    SECOND_LOAD,
)
from cohortloom.quality.lines import profile_exports
from cohortloom.schema import EXPORT_KEY, POSITION_COLUMNS, REQUIRED_COLUMNS
from cohortloom.sources.tables import read_clean_lines, read_raw_lines, read_table
from cohortloom.storage.folders import new_folder
from cohortloom.storage.tables import StoredTable


def _split_into_batches(lines: DataFrame, *cutoffs: datetime) -> list[DataFrame]:
    """Split lines into consecutive batches by ``landed_at``. Each cutoff is the inclusive start of the next batch."""
    batches = []
    for cutoff in cutoffs:
        is_before_cutoff = F.col("landed_at") < timestamp_ntz_literal(cutoff)
        batches.append(lines.where(is_before_cutoff))
        lines = lines.where(~is_before_cutoff)
    return [*batches, lines]


def append_new_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load: datetime = FIRST_LOAD,
) -> DataFrame:
    """Ingest each uploaded file exactly once across three runs: uploads before ``first_load``, all, then a replay."""
    brands, uploads, files = (
        read_table(spark, data_dir, name)
        for name in ("brands", "uploads", "export_files")
    )
    landing_zone = LandingZone(spark, output_dir or new_folder(spark, "landing"))
    landing_zone.add_lines(read_raw_lines(spark, data_dir), run=0)
    initial_uploads = uploads.where(
        F.col("uploaded_at") < timestamp_ntz_literal(first_load)
    )
    for run, run_uploads in enumerate([initial_uploads, uploads, uploads], start=1):
        landing_zone.add_uploads(brands, run_uploads, files, run)
    profile = profile_exports(landing_zone.lines(), "added_in_run")
    return profile.select(
        *EXPORT_KEY, "added_in_run", "n_lines", "n_clean", "total_sales"
    )


def merge_reexported_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load: datetime = FIRST_LOAD,
) -> DataFrame:
    """Upsert overlapping exports into one table, so a re-exported order replaces its earlier version."""
    merged_lines = MergedLinesTable(
        spark, output_dir or new_folder(spark, "merged-lines")
    )
    for lines in _split_into_batches(read_clean_lines(spark, data_dir), first_load):
        merged_lines.merge(lines)
    return merged_lines.table.read()


def upsert_first_purchase(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load: datetime = FIRST_LOAD,
) -> DataFrame:
    """Write customers from the initial load, upsert from later lines, and report which customers changed."""
    customers = CustomerTable(spark, output_dir or new_folder(spark, "customers"))
    initial_batch, incremental_batch = _split_into_batches(
        read_clean_lines(spark, data_dir), first_load
    )
    customers.merge(initial_batch, batch=1)
    customers.merge(incremental_batch, batch=2)
    return customers.read(batch=2)


def refresh_cohort_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load: datetime = FIRST_LOAD,
    second_load: datetime = SECOND_LOAD,
) -> DataFrame:
    """Incrementally refresh stored cohort cells in three batches, and report which batch last changed each cell."""
    store = CellStore(spark, output_dir or new_folder(spark, "cells"))
    for batch, lines in enumerate(
        _split_into_batches(read_clean_lines(spark, data_dir), first_load, second_load),
        start=1,
    ):
        store.apply(lines, batch)
    return store.read()


def report_restatements(
    spark: SparkSession, data_dir: str, reported_at: datetime = FIRST_LOAD
) -> DataFrame:
    """Show how late-arriving exports changed previously reported month-cohort metrics."""
    return find_restatements(read_clean_lines(spark, data_dir), reported_at)


def cohort_membership_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a versioned history of each customer's cohort membership."""
    table = StoredTable(spark, output_dir or new_folder(spark, "membership"))
    table.replace(build_membership_history(read_clean_lines(spark, data_dir)))
    return table.read()


def expire_customer_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_expiry: datetime = FIRST_EXPIRY,
    second_expiry: datetime = SECOND_EXPIRY,
) -> DataFrame:
    """Write the lines, then pseudonymize inactive customers in two retention runs, erasing their emails and notes."""
    lines_table = RetainedLinesTable(
        spark, output_dir or new_folder(spark, "retained-lines")
    )
    lines_table.store(read_raw_lines(spark, data_dir))
    lines_table.expire(first_expiry, run=1)
    if stale_paths := lines_table.expire(second_expiry, run=2):
        warnings.warn(
            f"An earlier run left data that may hold erased values. Remove: {', '.join(stale_paths)}",
            stacklevel=2,
        )
    retention_cols = "pseudonym", "product_cohort", "expired_in_run"
    return lines_table.read().select(
        *POSITION_COLUMNS, "brand_id", *REQUIRED_COLUMNS, "note", *retention_cols
    )
