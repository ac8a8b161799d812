"""Read the input tables, each stored as a Parquet file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators.cleaning import clean
from cohortloom.schema import (
    OPTIONAL_COLUMNS,
    POSITION_COLUMNS,
    REQUIRED_COLUMNS,
    require_columns,
)
from cohortloom.storage.folders import Location

# Spark's minimum input split size, which does not account for parsing cost.
_MIN_SPLIT_BYTES = 4 << 20
# Schemas of the tables that can be streamed. A streaming source needs its schema before the first file arrives.
STREAM_SCHEMAS = {
    "export_files": "url string, content binary",
    "export_lines": "upload_seq long, row_seq long, brand_id string, landed_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)),
    "report_requests": "request_id long, received_at timestamp_ntz, body string",
    "delivery_log": "request_id long, report_type string, cohort_type string, posted_at timestamp_ntz, http_status int",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed export lines, with all export fields as raw strings."""
    lines = read_table(spark, data_dir, "export_lines")
    require_columns(lines, ["brand_id", *POSITION_COLUMNS, *REQUIRED_COLUMNS])
    return lines


def read_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed export lines as typed columns, dropping empty and undated lines."""
    return clean(read_raw_lines(spark, data_dir))


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read attachments as ``url`` and ``content``, repartitioning if the table is too small for one split per core."""
    files = read_table(spark, data_dir, "export_files").select("url", "content")
    cores = spark.sparkContext.defaultParallelism
    if (
        Location(spark, table_path(data_dir, "export_files")).size()
        < cores * _MIN_SPLIT_BYTES
    ):
        return files.repartition(cores, "url")
    return files
