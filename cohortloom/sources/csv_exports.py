"""Read CSV exports, detecting the encoding and header of each file.

The input is a DataFrame with one row per file and its bytes in ``content``. Files are parsed independently, without
a shuffle, so a malformed file cannot fail the job or affect other files.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions import csv_text
from cohortloom.functions.caching import built_once
from cohortloom.functions.paths import url_to_path, path_to_url
from cohortloom.functions.values import null_if_missing
from cohortloom.operators.salting import balanced_join
from cohortloom.schema import REQUIRED_COLUMNS
from cohortloom.storage.files import write_files
from cohortloom.storage.folders import Location, materialize

READABLE = "ok"
NO_CONTENT = "no_content"
_BYTE_ORDER_MARK = "\ufeff"

# Aliases for required columns: either a source-to-required name mapping applied to all files, or a per-file
# DataFrame of ``url``, ``source_column`` and ``required_column``.
Renames = Mapping[str, str] | DataFrame


class Scan(NamedTuple):
    """The result of a single pass over export files."""

    files: DataFrame
    """One row per file, with its ``status`` and ``missing_columns``."""
    records: DataFrame
    """One row per data record of a readable file, with a zero-based ``row_seq``."""


def is_readable() -> Column:
    return F.col("status") == READABLE


def decode_files(files: DataFrame) -> DataFrame:
    """Add ``encoding``, ``had_bom`` and ``text``. A file with any invalid UTF-8 is decoded entirely as ISO-8859-1."""
    as_utf8 = F.col("content").cast("string")
    is_utf8 = F.col("encoding") == "UTF-8"
    text = F.when(F.col("had_bom"), F.substr(as_utf8, F.lit(2))).when(is_utf8, as_utf8)
    return (
        files.withColumn(
            "encoding",
            F.when(F.is_valid_utf8(as_utf8), "UTF-8").otherwise("ISO-8859-1"),
        )
        .withColumn("had_bom", is_utf8 & as_utf8.startswith(_BYTE_ORDER_MARK))
        .withColumn("text", text.otherwise(F.decode("content", "ISO-8859-1")))
    )


def inspect_files(files: DataFrame) -> DataFrame:
    """Replace ``content`` with the decoded ``text``, the ``header`` names and a validation ``status``.

    The status is ``ok`` for a readable file, otherwise the first match among ``no_content``, ``open_quote``,
    ``no_header`` and ``long_record``.
    """
    text = F.col("text")
    status = (
        F.when(text.isNull(), NO_CONTENT)
        .when(csv_text.is_blank(text), "no_header")
        .when(csv_text.fits_width(text, F.array_size("header")), READABLE)
        .when(csv_text.has_unclosed_quote(text), "open_quote")
        .otherwise("long_record")
    )
    return (
        decode_files(files)
        .drop("content", "encoding", "had_bom")
        .withColumn("header", csv_text.first_record(text))
        .withColumn(
            "header",
            F.transform(csv_text.raw_fields(F.col("header")), csv_text.unquote),
        )
        .withColumn("status", status)
    )


def rename_columns(inspected_files: DataFrame, renames: Renames | None) -> DataFrame:
    """Rename header columns to their required names, unless the file already has a column with that name."""
    if renames is None:
        return inspected_files
    if isinstance(renames, DataFrame):
        entries = F.collect_list(F.struct("source_column", "required_column"))
        renames_by_url = renames.where(F.col("source_column").isNotNull()).groupBy(
            "url"
        )
        rename_maps = materialize(
            renames_by_url.agg(F.map_from_entries(entries).alias("new_names"))
        )
        files_with_renames = balanced_join(
            inspected_files, rename_maps, ["url"], "left"
        )
    else:
        rename_map = F.map_from_arrays(
            F.lit(list(renames)), F.lit(list(renames.values()))
        )
        files_with_renames = inspected_files.withColumn(
            "new_names", rename_map.cast("map<string, string>")
        )

    def resolve_name(name: Column) -> Column:
        required_name = F.try_element_at("new_names", name)
        return F.when(
            ~F.array_contains("header", required_name), required_name
        ).otherwise(name)

    return files_with_renames.withColumn(
        "header", F.transform("header", resolve_name)
    ).drop("new_names")


def missing_columns(header: Column) -> Column:
    """Return a sorted array of the required columns missing from ``header``."""
    return F.array_except(F.lit(sorted(REQUIRED_COLUMNS)), header)


def field_value(raw_field: Column) -> Column:
    """Unquote a raw field and convert missing-value tokens, quoted or not, to null."""
    return null_if_missing(csv_text.unquote(raw_field))


def split_records(inspected_files: DataFrame) -> DataFrame:
    """Explode files into data records with ``row_seq`` and raw ``fields``. Both are null for a file with no records."""
    records = F.when(is_readable(), csv_text.data_records(F.col("text")))
    return (
        inspected_files.select(
            "*", F.posexplode_outer(records).alias("row_seq", "record")
        )
        .withColumns(
            {
                "row_seq": F.col("row_seq").cast("long"),
                "fields": csv_text.raw_fields(F.col("record")),
            }
        )
        .drop("text", "record")
    )


def _raw_field_at(position: Column) -> Column:
    return F.get("fields", position.cast("int") - 1)


@built_once
def _field_steps(*columns: str) -> list[dict[str, Column]]:
    """Build three projections: extract ``columns`` from ``fields``, unquote them, and null out missing values."""
    return [
        {name: _raw_field_at(F.col(f"places.{name}")) for name in columns},
        {name: csv_text.unquote(F.col(name)) for name in columns},
        {name: null_if_missing(F.col(name)) for name in columns},
    ]


def scan_inspected(
    inspected_files: DataFrame,
    columns: Sequence[str] = REQUIRED_COLUMNS,
    keep_extra: bool = False,
) -> Scan:
    """Extract ``columns`` by header name from the output of ``inspect_files``. See ``scan_exports``."""
    passthrough_columns = [
        name
        for name in inspected_files.columns
        if name not in ("text", "header", "status")
    ]
    header = F.col("header")
    file_exprs = {
        "missing_columns": F.when(is_readable(), missing_columns(header)),
        "places": F.struct(
            *[F.array_position(header, name).alias(name) for name in columns]
        ),
    }
    extract_exprs, unquote_exprs, nullify_exprs = _field_steps(*columns)
    value_exprs = dict(extract_exprs)
    if keep_extra:
        file_exprs["others"] = F.transform(
            F.array_except(header, F.lit(list(columns))),
            lambda name: F.struct(
                name.alias("key"), F.array_position(header, name).alias("place")
            ),
        )
        extra_entries = F.transform(
            "others",
            lambda column: F.concat(
                column["key"], F.lit("="), field_value(_raw_field_at(column["place"]))
            ),
        )
        value_exprs["extra_fields"] = F.sort_array(F.array_compact(extra_entries))
    # Store file metadata on each file's first row, so one materialized table provides both files and records.
    is_first_row = F.coalesce("row_seq", F.lit(0)) == 0
    metadata_exprs = {
        name: F.when(is_first_row, F.col(name))
        for name in ("status", "missing_columns")
    }
    parsed_rows = materialize(
        split_records(inspected_files.withColumns(file_exprs))
        .withColumns(value_exprs | metadata_exprs)
        .withColumns(unquote_exprs)
        .withColumns(nullify_exprs)
        .select(*passthrough_columns, "row_seq", *value_exprs, *metadata_exprs)
    )
    return Scan(
        files=parsed_rows.where(F.col("status").isNotNull()).select(
            *passthrough_columns, *metadata_exprs
        ),
        records=parsed_rows.where(F.col("row_seq").isNotNull()).select(
            *passthrough_columns, "row_seq", *value_exprs
        ),
    )


def scan_exports(
    files: DataFrame,
    columns: Sequence[str] = REQUIRED_COLUMNS,
    keep_extra: bool = False,
) -> Scan:
    """Parse the files in one pass, extracting ``columns`` by header name. Other columns of ``files`` pass through.

    Values remain untrimmed strings. They are null if the value is missing, the record has too few fields or the file
    lacks the column. For duplicate header names, the first column is used. ``keep_extra`` adds ``extra_fields``, the
    sorted ``name=value`` entries of all other CSV columns.
    """
    return scan_inspected(inspect_files(files), columns, keep_extra)


def read_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the files under ``input_dir``, with their path as ``url`` and their bytes as ``content``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    return files.select(F.col("path").alias("url"), "content")


def stage_files(files: DataFrame, staging_dir: str) -> DataFrame:
    """Write each ``content`` to a file under ``staging_dir``, and read back ``url`` and ``content``.

    Spark skips zero-byte files, so rows with null or empty content are taken directly from ``files``.
    """
    spark = files.sparkSession
    has_content = F.coalesce(F.octet_length("content"), F.lit(0)) > 0
    write_files(
        files.where(has_content).withColumn("path", url_to_path(F.col("url"))),
        staging_dir,
    )
    empty_files = files.where(~has_content).select("url", "content")
    if not Location(spark, staging_dir).exists():
        return empty_files
    return (
        read_folder(spark, staging_dir)
        .withColumn("url", path_to_url(F.col("url")))
        .unionByName(empty_files)
    )
