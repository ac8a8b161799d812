"""Parse and validate the report request log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.json_text import extract_identifier_fields, is_json_object
from cohortloom.operators.filtering import filter_without_pushdown

# Error messages returned to callers.
INVALID_BODY = "Invalid body"
NO_BRAND_NAME = "Brand name not specified"
NO_BRAND_ID = "Brand ID not specified"


def parse_requests(request_log: DataFrame) -> DataFrame:
    """Parse ``brand_name`` and ``brand_id`` from each row's JSON ``body``, and set ``error`` for invalid requests."""
    is_well_formed = F.col("well_formed")
    fields = extract_identifier_fields(
        F.when(is_well_formed, F.col("body")), ["brand_name", "brand_id"]
    )
    error = (
        F.when(~is_well_formed, INVALID_BODY)
        .when(F.col("brand_name").isNull(), NO_BRAND_NAME)
        .when(F.col("brand_id").isNull(), NO_BRAND_ID)
    )
    return (
        request_log.withColumn("well_formed", is_json_object(F.col("body")))
        .withColumns(fields)
        .select(
            "request_id",
            "received_at",
            *fields,
            error.isNull().alias("valid"),
            error.alias("error")
        )
    )


def distinct_requests(request_log: DataFrame) -> DataFrame:
    """Deduplicate and parse the requests. Log rows with the same ``request_id`` are exact duplicates."""
    return parse_requests(
        request_log.select("request_id", "received_at", "body").distinct()
    )


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the parsed requests that have both a brand name and a brand id."""
    return filter_without_pushdown(requests, F.col("valid")).drop("valid", "error")
