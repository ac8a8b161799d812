"""Track pending report deliveries for each request."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.reports.manifest import explode_reports, is_known_report
from cohortloom.sources.requests import distinct_requests, filter_valid_requests
from cohortloom.storage.tables import StoredTable

REQUESTED_REPORT_KEY = ["request_id", "report_type", "cohort_type"]


def is_successful_delivery() -> Column:
    """Return whether a delivery attempt succeeded, or null if it timed out."""
    return F.col("http_status").between(200, 399)


def find_pending_reports(request_log: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Return one row per undelivered report of a valid request, with a summary of its delivery attempts.

    ``resume_here`` flags the request's first undelivered report, where delivery resumes after a restart.
    """
    attempts = (
        delivery_log.where(is_known_report())
        .select(*REQUESTED_REPORT_KEY, "posted_at", "http_status")
        .distinct()
        .groupBy(*REQUESTED_REPORT_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.max(F.struct("posted_at", "http_status")).alias("last"),
            F.bool_or(is_successful_delivery()).alias("delivered"),
        )
    )
    requested_reports = explode_reports(
        filter_valid_requests(distinct_requests(request_log))
    )
    pending_reports = requested_reports.join(
        attempts, REQUESTED_REPORT_KEY, "left"
    ).where(~F.col("delivered").eqNullSafe(True))
    return pending_reports.select(
        "request_id",
        "position",
        "brand_id",
        "report_type",
        "cohort_type",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.col("last.posted_at").alias("last_posted_at"),
        F.col("last.http_status").alias("last_status"),
        (
            F.col("position")
            == F.min("position").over(Window.partitionBy("request_id"))
        ).alias("resume_here"),
    )


def sync_outbox(
    outbox: StoredTable, request_log: DataFrame, delivery_log: DataFrame
) -> DataFrame:
    """Overwrite the outbox with the pending reports, ordered within each request. Does not send any reports.

    A rerun never queues duplicates, and removes reports delivered since the previous run.
    """
    outbox.replace(
        find_pending_reports(request_log, delivery_log).sortWithinPartitions(
            "request_id", "position"
        )
    )
    return outbox.read()
