"""Read and write reports as wide CSV files: ``cohort``, ``cohort_size``, then one column per offset."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.functions.csv_text import quote_field
from cohortloom.functions.paths import partition_dir_name
from cohortloom.storage.files import write_files

_LEADING_COLUMNS = ["cohort", "cohort_size"]


def _format_csv_record(leading_fields: Column, array_column: str) -> Column:
    formatted_values = F.coalesce(F.col(array_column).cast("array<string>"), F.array())
    return F.array_join(F.concat(leading_fields, formatted_values), ",", "")


def write_reports(matrices: DataFrame, output_dir: str) -> None:
    """Write matrix rows to their ``path`` under ``output_dir``, sorted by cohort, with nulls as empty fields.

    A row with a null cohort is a placeholder for a report without customers and produces a header-only file.
    """
    leading_fields = F.array(
        quote_field(F.col("cohort")), F.col("cohort_size").cast("string")
    )
    record = F.when(
        F.col("cohort").isNotNull(), _format_csv_record(leading_fields, "values")
    ).alias("record")
    is_first_row = (
        F.row_number().over(Window.partitionBy("path").orderBy("cohort")) == 1
    )
    content = F.concat_ws(
        "\n",
        F.when(is_first_row, _format_csv_record(F.lit(_LEADING_COLUMNS), "offsets")),
        "record",
        F.lit(""),
    )
    chunks = matrices.select("path", "cohort", "offsets", record).withColumn(
        "content", content
    )
    write_files(chunks.sortWithinPartitions("path", "cohort"), output_dir)


def write_brand_reports(matrices: DataFrame, output_dir: str, file_name: str) -> None:
    """Write one report per brand to ``file_name`` in that brand's partition directory."""
    write_reports(
        matrices.withColumn(
            "path", F.concat(partition_dir_name("brand_id"), F.lit(f"/{file_name}"))
        ),
        output_dir,
    )


def read_brand_reports(
    matrices: DataFrame, report_dir: str, file_name: str
) -> DataFrame:
    """Read the output of ``write_brand_reports``, unpivoting every column after the first.

    ``matrices`` is only used to determine the expected brands and the maximum column count. The files are parsed by
    Spark's built-in CSV reader, so a round trip verifies that other tools can read them.
    """
    brand_widths = matrices.groupBy("brand_id").agg(
        F.max(F.array_size("offsets")).alias("width")
    )
    max_width = brand_widths.agg(F.max("width")).first()[0]
    columns = [f"c{index}" for index in range(len(_LEADING_COLUMNS) + (max_width or 0))]
    raw_records = matrices.sparkSession.read.csv(
        [] if max_width is None else [report_dir],
        schema=", ".join(f"{name} string" for name in columns),
        multiLine=True,
        escape='"',
        lineSep="\n",
        recursiveFileLookup=True,
        pathGlobFilter=file_name,
    )
    file_window = (
        Window.partitionBy("folder")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    records = raw_records.select(
        F.url_decode(F.element_at(F.split("_metadata.file_path", "/"), -2)).alias(
            "folder"
        ),
        F.monotonically_increasing_id().alias("place"),
        F.array(*columns).alias("fields"),
    ).withColumns(
        {
            "header": F.first("fields").over(file_window),
            "row_no": F.count("*").over(file_window) - 1,
        }
    )
    return (
        records.where(F.col("row_no") > 0)
        .join(
            brand_widths.withColumn("folder", partition_dir_name("brand_id")), "folder"
        )
        .select(
            "*", F.posexplode(F.array_compact("header")).alias("index", "column_name")
        )
        .where(F.col("index") > 0)
        .select(
            "brand_id",
            "row_no",
            (F.col("index") + 1).alias("column_no"),
            F.get("fields", 0).alias("cohort"),
            "column_name",
            F.get("fields", "index").cast("double").alias("value"),
        )
    )
