"""Jobs that load sales lines from upload records and CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.cleaning import with_inferred_days
from cohortloom.quality.files import transcode
from cohortloom.schema import POSITION_COLUMNS, REQUIRED_COLUMNS
from cohortloom.sources.brand_sales import SUCCESS, load_sales
from cohortloom.sources.csv_exports import is_readable, stage_files, scan_exports
from cohortloom.sources.tables import (
    read_clean_lines,
    read_export_files,
    read_raw_lines,
    read_table,
)
from cohortloom.sources.uploads import list_brand_uploads
from cohortloom.storage.folders import write_table
from cohortloom.storage.tables import new_version


def select_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source uploads and files for each brand's reports."""
    return list_brand_uploads(
        read_table(spark, data_dir, "brands"), read_table(spark, data_dir, "uploads")
    )


def csv_encoding_fallback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect each file's encoding and write its text as UTF-8."""
    transcoded = transcode(read_export_files(spark, data_dir))
    with new_version(spark, output_dir) as version_dir:
        return write_table(transcoded, version_dir).drop("text")


def union_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage all exports in a directory and union them by column name, keeping extra columns."""
    with new_version(spark, output_dir) as version_dir:
        scan = scan_exports(
            stage_files(read_export_files(spark, data_dir), f"{version_dir}/files"),
            keep_extra=True,
        )
        write_table(
            scan.files.where(~is_readable()).select("url", "status"),
            f"{version_dir}/unreadable",
        )
    return scan.records


def load_brand_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each brand's CSV exports as raw lines, and record failed brands with their failure reasons."""
    sales = load_sales(
        *(
            read_table(spark, data_dir, name)
            for name in ("brands", "uploads", "export_files")
        )
    )
    with new_version(spark, output_dir) as version_dir:
        write_table(sales.statuses.where(F.col("status") != SUCCESS), version_dir)
    return sales.lines


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines into typed columns, dropping empty and undated lines."""
    return read_clean_lines(spark, data_dir).select(
        *POSITION_COLUMNS, "brand_id", *REQUIRED_COLUMNS
    )


def parse_days_by_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export's dates using the format inferred from its first parseable date."""
    return with_inferred_days(read_raw_lines(spark, data_dir)).select(
        *POSITION_COLUMNS, "brand_id", "day_format", "day"
    )
