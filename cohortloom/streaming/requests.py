"""Streaming jobs for report requests and deliveries. Late data is always accepted, so neither uses a watermark."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortloom.operators.lookup import lookup, rows_per_key
from cohortloom.reports.deliveries import REQUESTED_REPORT_KEY, is_successful_delivery
from cohortloom.reports.manifest import REPORTS_PER_BUNDLE, is_known_report
from cohortloom.sources.requests import filter_valid_requests, parse_requests
from cohortloom.storage.folders import materialize
from cohortloom.storage.tables import KeyedTable, StoredTable
from cohortloom.streaming.runtime import (
    HIGH_CARDINALITY_SETTINGS,
    deduplicate_stream,
    start,
)

BURST_GAP = timedelta(minutes=10)
DELIVERY_DEADLINE = timedelta(minutes=30)
_CALLER_KEY = ["brand_name", "brand_id"]
# Request ids are sequential, so a batch's events fall into only a few id ranges of this size.
_REQUESTS_PER_CLUSTER = 1024


def _span_aggregates() -> list[Column]:
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("requests").alias("requests"),
        F.max(F.struct("last_at", "run_request_id"))["run_request_id"].alias(
            "run_request_id"
        ),
    ]


def _requests_to_spans(requests: DataFrame) -> DataFrame:
    """Convert each request to a single-request time span."""
    return requests.select(
        *_CALLER_KEY,
        F.col("received_at").alias("first_at"),
        F.col("received_at").alias("last_at"),
        F.lit(1).cast("long").alias("requests"),
        F.col("request_id").alias("run_request_id"),
    )


def _merge_spans_by_slot(spans: DataFrame) -> DataFrame:
    """Merge a caller's spans that start in the same ``BURST_GAP`` tumbling window, since they always share a burst."""
    time_window = F.window("first_at", f"{BURST_GAP.seconds} seconds")
    return (
        spans.groupBy(*_CALLER_KEY, time_window).agg(*_span_aggregates()).drop("window")
    )


def _sessionize_spans(spans: DataFrame) -> DataFrame:
    """Merge spans at most ``BURST_GAP`` apart into bursts. A caller has at most a few spans per tumbling window."""
    caller_window = Window.partitionBy(*_CALLER_KEY).orderBy("first_at")
    session_end = F.max("last_at").over(
        caller_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(BURST_GAP)
    return (
        _merge_spans_by_slot(spans)
        .withColumn("opens", F.col("first_at") > session_end)
        .withColumn("burst", F.count_if("opens").over(caller_window))
        .groupBy(*_CALLER_KEY, "burst")
        .agg(*_span_aggregates())
        .drop("burst")
    )


def track_bursts(
    log: DataFrame, folder: str, interval: str | None = None
) -> tuple[StreamingQuery, StoredTable]:
    """Sessionize each caller's valid requests into the ``bursts`` table, with ``BURST_GAP`` as the session gap.

    A single report run, for ``run_request_id``, serves the whole burst. Each batch appends one span per new request,
    directly from the task that deduplicated it. Spans are merged on read or compaction to avoid a shuffle per batch.
    """
    table = StoredTable(log.sparkSession, f"{folder}/bursts", combine=_sessionize_spans)
    requests = deduplicate_stream(filter_valid_requests(parse_requests(log)))
    return (
        start(
            _requests_to_spans(requests),
            table.append,
            table,
            folder,
            interval,
            HIGH_CARDINALITY_SETTINGS,
        ),
        table,
    )


def _delivery_statuses(events: DataFrame) -> DataFrame:
    request_cols = ["request_id", "brand_id", "received_at"]
    requests = events.groupBy("request_id").agg(
        *[F.max(name).alias(name) for name in request_cols[1:]], rows_per_key()
    )
    posts = events.select(*REQUESTED_REPORT_KEY, "posted_at")
    progress = (
        lookup(posts, requests, ["request_id"], spread_by=posts.columns)
        .groupBy(*request_cols, "report_type", "cohort_type")
        .agg(
            F.min(
                F.when(F.col("posted_at") >= F.col("received_at"), F.col("posted_at"))
            ).alias("delivered_at")
        )
        .groupBy(*request_cols)
        .agg(
            F.count("delivered_at").cast("int").alias("reports_delivered"),
            F.max("delivered_at").alias("latest"),
        )
        .where(F.col("received_at").isNotNull())
    )
    delivered_count = F.col("reports_delivered")
    completed_at = F.when(delivered_count == REPORTS_PER_BUNDLE, F.col("latest"))
    status = (
        F.when(
            completed_at <= F.col("received_at") + F.lit(DELIVERY_DEADLINE), "on_time"
        )
        .when(completed_at.isNotNull(), "late")
        .when(delivered_count > 0, "partial")
        .otherwise("none")
    )
    return progress.select(
        "request_id",
        "brand_id",
        delivered_count,
        completed_at.alias("completed_at"),
        status.alias("status"),
    )


def track_deadlines(
    request_log: DataFrame,
    delivery_log: DataFrame,
    folder: str,
    interval: str | None = None,
) -> tuple[StreamingQuery, StoredTable]:
    """Track the delivery status of each valid request's six reports in ``deadlines``: on time, late, partial or none.

    A delivery may be read before its request, so both streams are appended to a shared ``events`` table. Each batch
    looks up the events of the affected requests and upserts their status.
    """
    spark = request_log.sparkSession
    events = StoredTable(
        spark,
        f"{folder}/events",
        cluster=F.floor(F.col("request_id") / _REQUESTS_PER_CLUSTER),
    )
    table = KeyedTable(spark, f"{folder}/deadlines", ["request_id"])
    requests = filter_valid_requests(parse_requests(request_log)).select(
        "request_id", "brand_id", "received_at"
    )
    posts = delivery_log.where(is_known_report() & is_successful_delivery()).select(
        *REQUESTED_REPORT_KEY, "posted_at"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = materialize(batch_df.distinct())
        events.append(new_events, batch_id)
        table.upsert(
            _delivery_statuses(events.lookup(new_events, ["request_id"])), batch_id
        )

    return (
        start(
            requests.unionByName(posts, allowMissingColumns=True),
            process_batch,
            table,
            folder,
            interval,
        ),
        table,
    )
