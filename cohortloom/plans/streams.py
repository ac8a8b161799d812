"""Streaming jobs that process all available input, then stop. Rerunning with the same ``output_dir`` resumes a job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators.cleaning import clean
from cohortloom.sources.tables import STREAM_SCHEMAS, table_path
from cohortloom.storage.folders import new_folder
from cohortloom.streaming import requests, sales
from cohortloom.streaming.runtime import FILES_PER_BATCH, stream_table


def _run_until_caught_up(
    job: Callable,
    tables: list[str],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    files_per_batch: int,
) -> DataFrame:
    """Run a streaming job over all available data in the named tables, and return its output table."""
    job_dir = output_dir or new_folder(spark, "stream")
    streams = [
        stream_table(
            spark,
            table_path(data_dir, name),
            STREAM_SCHEMAS[name],
            f"{job_dir}/inbox/{name}",
            files_per_batch,
        )
        for name in tables
    ]
    _, output_table = job(*streams, job_dir)
    return output_table.read()


def _run_on_clean_lines(job: Callable, *args: object) -> DataFrame:
    return _run_until_caught_up(
        lambda raw_lines, job_dir: job(clean(raw_lines), job_dir),
        ["export_lines"],
        *args,
    )


def stream_export_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest export files as they arrive, appending their clean lines to a table."""
    return _run_until_caught_up(
        sales.ingest_files,
        ["export_files"],
        spark,
        data_dir,
        output_dir,
        files_per_batch,
    )


def stream_first_purchase(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each customer's first purchase and cumulative spend."""
    return _run_on_clean_lines(
        sales.track_customers, spark, data_dir, output_dir, files_per_batch
    )


def stream_cohort_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the month-cohort metrics, correcting them for late-arriving purchases."""
    return _run_on_clean_lines(
        sales.track_month_cells, spark, data_dir, output_dir, files_per_batch
    )


def stream_distinct_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate lines across exports, emitting each line only once."""
    return _run_on_clean_lines(
        sales.drop_copies, spark, data_dir, output_dir, files_per_batch
    )


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each brand's daily revenue, tracking the late-arriving portion."""
    return _run_on_clean_lines(
        sales.track_daily_revenue, spark, data_dir, output_dir, files_per_batch
    )


def stream_request_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Group each burst of duplicate report requests into a single run."""
    return _run_until_caught_up(
        requests.track_bursts,
        ["report_requests"],
        spark,
        data_dir,
        output_dir,
        files_per_batch,
    )


def stream_delivery_deadlines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Flag requests whose six reports were not all delivered by the deadline."""
    log_tables = ["report_requests", "delivery_log"]
    return _run_until_caught_up(
        requests.track_deadlines,
        log_tables,
        spark,
        data_dir,
        output_dir,
        files_per_batch,
    )
