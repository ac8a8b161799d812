"""Process the report request log."""

from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.days import format_run_timestamp
from cohortloom.functions.paths import partition_dir_name
from cohortloom.operators.running import after, before, with_running_aggregates
from cohortloom.operators.salting import balanced_join
from cohortloom.reports.bundles import ReadOptions, compute_reports, publish
from cohortloom.sources.brand_sales import SUCCESS
from cohortloom.sources.requests import distinct_requests, filter_valid_requests
from cohortloom.sources.uploads import equivalent_names, match_uploads
from cohortloom.storage.folders import materialize
from cohortloom.storage.tables import StoredTable

_BUNDLE_KEY = ["brand_name", "brand_id"]
_RESULT_COLUMNS = ["start_date", "end_date", "customers", "run_stamp"]


def serve_requests(
    request_log: DataFrame,
    uploads: DataFrame,
    files: DataFrame,
    output_dir: str,
    read_options: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Publish bundles for valid requests, and store every request's outcome in the ``request_outcomes`` table.

    Requests with the same brand name and id share one bundle, which uses the latest request's timestamp. Output is
    partitioned by brand id and then by brand name, because callers may use one id with several names.
    """
    requests = materialize(distinct_requests(request_log))
    valid_requests = requests.where("valid")
    # Callers abbreviate names. Compute names that match the same uploads once, under the name that sorts first.
    bundles = materialize(
        valid_requests.groupBy(*_BUNDLE_KEY)
        .agg(format_run_timestamp(F.max("received_at")).alias("run_stamp"))
        .join(
            equivalent_names(valid_requests.select("brand_name").distinct(), uploads),
            "brand_name",
            "left",
        )
        .select(
            F.col("brand_name").alias("requested_name"),
            F.coalesce("least_name", "brand_name").alias("brand_name"),
            "brand_id",
            "run_stamp",
            F.concat_ws(
                "/", partition_dir_name("brand_id"), partition_dir_name("brand_name")
            ).alias("folder"),
        )
    )
    reports = compute_reports(
        bundles.select("brand_name").distinct(), uploads, files, read_options
    )
    published_bundles = (
        publish(bundles, reports, output_dir)
        .where(F.col("position") == 1)
        .select("folder", *_RESULT_COLUMNS)
    )
    bundle_results = materialize(
        bundles.drop("run_stamp")
        .join(reports.outcomes.select("brand_name", "status"), "brand_name")
        .join(published_bundles, "folder", "left")
        .select(
            F.col("requested_name").alias("brand_name"),
            "brand_id",
            "status",
            *_RESULT_COLUMNS,
        )
    )
    outcome = F.coalesce("error", "status")
    status_code = F.when(outcome == SUCCESS, HTTPStatus.OK.value).otherwise(
        HTTPStatus.BAD_REQUEST.value
    )
    request_results = balanced_join(requests, bundle_results, _BUNDLE_KEY, "left")
    table = StoredTable(request_log.sparkSession, f"{output_dir}/request_outcomes")
    table.replace(
        request_results.select(
            "request_id",
            *_BUNDLE_KEY,
            status_code.alias("http_status"),
            outcome.alias("outcome"),
            *_RESULT_COLUMNS,
        )
    )
    return table.read()


def request_freshness(request_log: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the upload counts before and after each valid request, with the nearest upload on each side.

    Requests and uploads are unioned into one timeline per brand name and evaluated with running aggregates. This
    scales linearly, whereas joining requests to uploads would produce a Cartesian product for each name.
    """
    requests = materialize(filter_valid_requests(distinct_requests(request_log)))
    matched_uploads = match_uploads(requests.select("brand_name").distinct(), uploads)
    timeline = matched_uploads.select(
        "brand_name",
        F.col("uploaded_at").alias("at"),
        F.lit(False).alias("is_request"),
        F.col("upload_seq").alias("id"),
    ).union(requests.select("brand_name", "received_at", F.lit(True), "request_id"))
    upload = F.when(~F.col("is_request"), F.struct("at", "id"))
    is_upload = upload.isNotNull().cast("int")
    timeline_with_stats = with_running_aggregates(
        timeline,
        ["brand_name"],
        ["at", "is_request", "id"],
        uploads_seen=before(F.sum, is_upload),
        latest=before(F.max, upload),
        uploads_since=after(F.sum, is_upload),
        following=after(F.min, upload),
    )
    return timeline_with_stats.where("is_request").select(
        F.col("id").alias("request_id"),
        "brand_name",
        F.col("at").alias("received_at"),
        "uploads_seen",
        "uploads_since",
        F.col("latest.id").alias("latest_upload_seq"),
        F.col("latest.at").alias("latest_uploaded_at"),
        F.col("following.at").alias("stale_at"),
    )
