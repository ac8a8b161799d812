"""Encoding, structure and schema drift checks on export files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions import csv_text
from cohortloom.operators.filtering import filter_without_pushdown
from cohortloom.operators.running import before, with_running_aggregates
from cohortloom.schema import REQUIRED_COLUMNS
from cohortloom.sources.csv_exports import (
    decode_files,
    inspect_files,
    is_readable,
    missing_columns,
)
from cohortloom.sources.uploads import match_uploads


def transcode(files: DataFrame) -> DataFrame:
    """Transcode each file with non-null content to UTF-8 ``text``, with its original encoding, sizes and checksum."""
    return decode_files(files.where(F.col("content").isNotNull())).select(
        "url",
        "encoding",
        "had_bom",
        F.octet_length("content").cast("long").alias("n_bytes"),
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("text", 256).alias("text_sha256"),
        "text",
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's status and, if it is readable, its column and record counts and missing required columns."""
    readable = is_readable()
    parsed_files = inspect_files(files).withColumns(
        {
            "n_columns": F.when(readable, F.array_size("header")),
            "records": F.when(readable, csv_text.data_records(F.col("text"))),
        }
    )
    short_records = F.filter(
        "records",
        lambda record: F.array_size(csv_text.raw_fields(record)) < F.col("n_columns"),
    )
    return parsed_files.select(
        "url",
        "status",
        "n_columns",
        F.array_size("records").cast("long").alias("n_records"),
        F.array_size(short_records).cast("long").alias("short_records"),
        F.when(readable, missing_columns(F.col("header"))).alias("missing_columns"),
    )


def _sorted_difference(left: Column, right: Column) -> Column:
    return F.sort_array(F.array_except(left, right))


def detect_schema_changes(
    brands: DataFrame, uploads: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the readable uploads whose header columns differ from those of the brand's previous readable upload."""
    headers = filter_without_pushdown(inspect_files(files), is_readable()).select(
        "url", F.array_distinct("header").alias("layout")
    )
    header_history = (
        match_uploads(brands, uploads)
        .join(headers, "url")
        .select("brand_id", "upload_seq", "layout")
    )
    header_pairs = with_running_aggregates(
        header_history,
        ["brand_id"],
        ["upload_seq"],
        previous=before(F.max, F.struct("upload_seq", "layout")),
    )
    new_columns = F.col("layout")
    old_columns = F.col("previous.layout")
    return header_pairs.where(new_columns != old_columns).select(
        "brand_id",
        "upload_seq",
        F.col("previous.upload_seq").alias("previous_upload_seq"),
        _sorted_difference(new_columns, old_columns).alias("added"),
        _sorted_difference(old_columns, new_columns).alias("removed"),
        (
            F.array_intersect(new_columns, old_columns)
            != F.array_intersect(old_columns, new_columns)
        ).alias("reordered"),
        F.arrays_overlap(
            _sorted_difference(old_columns, new_columns), F.lit(list(REQUIRED_COLUMNS))
        ).alias("lost_required"),
    )
