"""Ingest uploaded files into the raw lines table exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.schema import (
    EXPORT_KEY,
    OPTIONAL_COLUMNS,
    POSITION_COLUMNS,
    REQUIRED_COLUMNS,
)
from cohortloom.sources.brand_sales import scan_uploads
from cohortloom.sources.csv_exports import NO_CONTENT, is_readable
from cohortloom.sources.uploads import match_uploads
from cohortloom.storage.folders import scratch_scope
from cohortloom.storage.tables import StoredTable

_FIELDS = (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)
_LINES, _LEDGER = 0, 1


class LandingZone:
    """Ingested lines and ``skipped`` uploads, stored in one folder. Each run commits its lines atomically.

    The same commit appends to a ledger of processed uploads, so finding new uploads does not scan any lines.
    """

    def __init__(self, spark: SparkSession, folder: str):
        shard = F.when(F.col("row_seq").isNull(), _LEDGER).otherwise(_LINES)
        self._landed = StoredTable(
            spark, f"{folder}/lines", shard=shard, all_shards=(_LINES, _LEDGER)
        )
        self.skipped = StoredTable(spark, f"{folder}/skipped_uploads")

    def lines(self) -> DataFrame:
        return self._landed.read([_LINES])

    def add_lines(self, raw_lines: DataFrame, run: int) -> None:
        """Append lines that are already split into fields, unless this run has been committed."""
        self._land(raw_lines, raw_lines.select(*EXPORT_KEY).distinct(), run)

    def add_uploads(
        self, brands: DataFrame, uploads: DataFrame, files: DataFrame, run: int
    ) -> None:
        """Append the records from each brand's unprocessed uploads.

        An unreadable upload is recorded with its cause and does not block the others. It is retried in the next run
        as long as its file is still missing.
        """
        if self._landed.has_batch(run):
            return
        with scratch_scope():
            pending = match_uploads(brands, uploads).select(
                *EXPORT_KEY, "url", F.col("uploaded_at").alias("landed_at")
            )
            if self._landed.exists():
                pending = pending.join(
                    self._landed.read([_LEDGER]), list(EXPORT_KEY), "left_anti"
                )
            scan = scan_uploads(pending, files, _FIELDS)
            cause = (
                F.when(F.col("url").isNull(), "no_attachment")
                .otherwise(F.col("status"))
                .alias("cause")
            )
            unreadable = scan.files.where(~is_readable()).select(
                *EXPORT_KEY, "url", cause, F.lit(run).alias("run")
            )
            self.skipped.append(unreadable, batch=run)
            self._land(
                scan.records,
                scan.files.where(F.col("status") != NO_CONTENT).select(*EXPORT_KEY),
                run,
            )

    def _land(
        self, raw_lines: DataFrame, processed_uploads: DataFrame, run: int
    ) -> None:
        lines = raw_lines.select(*POSITION_COLUMNS, "brand_id", "landed_at", *_FIELDS)
        rows = lines.unionByName(processed_uploads, allowMissingColumns=True)
        self._landed.append(rows.withColumn("added_in_run", F.lit(run)), batch=run)
