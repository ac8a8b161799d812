"""Load and combine all exports uploaded under a brand name."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.salting import ROWS_PER_SALT, balanced_join, is_broadcastable
from cohortloom.schema import REQUIRED_COLUMNS
from cohortloom.session import shuffle_partitions
from cohortloom.sources.csv_exports import (
    NO_CONTENT,
    Renames,
    Scan,
    inspect_files,
    is_readable,
    rename_columns,
    scan_inspected,
)
from cohortloom.sources.uploads import match_uploads
from cohortloom.storage.folders import input_file_count, materialize

SUCCESS = "success"


class BrandSales(NamedTuple):
    statuses: DataFrame
    """One row per ``brand_id``, with ``status`` set to ``success`` or the failure cause."""
    lines: DataFrame
    """The raw lines of successfully loaded brands."""


def _prune_file_parts(urls: DataFrame, files: DataFrame) -> DataFrame:
    """Prune part files that contain none of ``urls``. A table with a single part file is returned unchanged."""
    if input_file_count(files) < 2:
        return files
    try:
        part_path = files.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        # The table is not read directly from a file source, so there are no part files to prune.
        return files
    matching_parts = (
        files.select("url", part_path.alias("part"))
        .join(urls, "url", "semi")
        .select("part")
        .distinct()
    )
    return files.where(part_path.isin([path for (path,) in matching_parts.collect()]))


def fetch_files(materialized_urls: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row of ``url`` and ``content`` per requested file, shuffling the content only once.

    Part files are pruned using only the ``url`` column, so ``content`` is read only from parts with a requested file.
    """
    urls = materialized_urls.select("url")
    can_broadcast = is_broadcastable(materialized_urls)
    requested_urls = F.broadcast(urls) if can_broadcast else urls.distinct()
    matched_files = (
        _prune_file_parts(requested_urls, files)
        .select("url", "content")
        .join(requested_urls, "url", "semi")
    )
    # Repartition because a few part files may hold all the matches, and parsing is far more expensive than reading.
    return (
        matched_files.repartition(shuffle_partitions(files.sparkSession), "url")
        if can_broadcast
        else matched_files
    )


def scan_uploads(
    uploads: DataFrame,
    files: DataFrame,
    columns: Sequence[str] = REQUIRED_COLUMNS,
    renames: Renames | None = None,
) -> Scan:
    """Read the file at the ``url`` of each brand and upload. Uploads without a file get the status ``no_content``.

    Each file is parsed once, even if several uploads reference it.
    """
    uploads = materialize(uploads)
    scan = scan_inspected(
        rename_columns(inspect_files(fetch_files(uploads, files)), renames), columns
    )
    upload_statuses = balanced_join(uploads, scan.files, ["url"], "left").fillna(
        {"status": NO_CONTENT}
    )
    records = scan.records
    uploads_with_url = uploads.where(F.col("url").isNotNull())
    passthrough_columns = uploads.drop("url").columns
    if (
        not uploads_with_url.groupBy("url")
        .count()
        .where(F.col("count") > ROWS_PER_SALT)
        .isEmpty()
    ):
        # The join duplicates a file's records for each upload. Repartition to spread that fan-out across tasks.
        records = records.repartition(
            shuffle_partitions(files.sparkSession), "url", "row_seq"
        )
    return Scan(
        upload_statuses,
        balanced_join(records, uploads_with_url, ["url"]).select(
            *passthrough_columns, "row_seq", *columns
        ),
    )


def load_sales(
    brands: DataFrame,
    uploads: DataFrame,
    files: DataFrame,
    renames: Renames | None = None,
) -> BrandSales:
    """Load the exports for each ``brand_id`` by its ``brand_name``, without deduplicating.

    Loading is all-or-nothing per brand, because a report on partial sales would be silently wrong. The failure
    cause is the first match among ``no_uploads``, ``no_attachment``, ``unreadable_file`` and ``missing_column``
    (a required column is missing from all of the brand's files).
    """
    matched_uploads = match_uploads(brands, uploads).select(
        "brand_id", "upload_seq", "url"
    )
    scan = scan_uploads(matched_uploads, files, renames=renames)
    missing_column_flags = [
        F.bool_and(F.array_contains("missing_columns", name))
        for name in REQUIRED_COLUMNS
    ]
    status = (
        F.when(F.count("status") == 0, "no_uploads")
        .when(F.count("url") < F.count("status"), "no_attachment")
        .when(F.bool_or(~is_readable()), "unreadable_file")
        .when(F.greatest(*missing_column_flags), "missing_column")
        .otherwise(SUCCESS)
    )
    upload_statuses = scan.files.unionByName(
        brands.select("brand_id"), allowMissingColumns=True
    )
    brand_statuses = materialize(
        upload_statuses.groupBy("brand_id").agg(status.alias("status"))
    )
    successful_brands = brand_statuses.where(F.col("status") == SUCCESS)
    return BrandSales(
        brand_statuses,
        balanced_join(scan.records, successful_brands, ["brand_id"], "semi"),
    )
