"""Checks for overlaps and date coverage gaps across a brand's exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.functions.days import date_of
from cohortloom.functions.values import cast_to_doubles, ratio, sum_or_zero
from cohortloom.operators.pairs import member_pairs
from cohortloom.schema import EXPORT_KEY, REQUIRED_COLUMNS
from cohortloom.storage.folders import materialize


def export_overlaps(lines: DataFrame) -> DataFrame:
    """Return pairs of a brand's exports that share identical clean lines, with the double-counted revenue.

    To avoid a self-join, collect the list of exports containing each distinct line, then aggregate lines with the
    same list. An export uploaded ten times therefore reduces to one row before any pairs are generated.
    """
    line_key = [*REQUIRED_COLUMNS, "brand_id"]
    line_groups = materialize(
        lines.where(F.col("order_id").isNotNull())
        .groupBy(*line_key, "upload_seq")
        .agg(F.count("*").alias("copies"))
        .groupBy(*line_key)
        .agg(
            F.sort_array(F.collect_list(F.struct("upload_seq", "copies"))).alias(
                "holders"
            )
        )
        .groupBy("brand_id", "holders")
        .agg(
            F.count("*").alias("lines"),
            sum_or_zero("total_sales").alias("sales"),
            F.min(date_of("day")).alias("first_date"),
            F.max(date_of("day")).alias("last_date"),
        )
    )
    export_sizes = (
        line_groups.select("brand_id", "lines", F.inline("holders"))
        .groupBy(*EXPORT_KEY)
        .agg(F.sum(F.col("lines") * F.col("copies")))
    )
    shared_copies = F.least("left.copies", "right.copies")
    export_pairs = (
        member_pairs(line_groups, "holders")
        .groupBy(
            "brand_id",
            F.col("left.upload_seq").alias("upload_a"),
            F.col("right.upload_seq").alias("upload_b"),
        )
        .agg(
            F.sum(shared_copies * F.col("lines")).alias("shared_lines"),
            F.sum(shared_copies * F.col("sales")).alias("shared_sales"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    return (
        export_pairs.join(
            export_sizes.toDF("brand_id", "upload_a", "size_a"),
            ["brand_id", "upload_a"],
        )
        .join(
            export_sizes.toDF("brand_id", "upload_b", "size_b"),
            ["brand_id", "upload_b"],
        )
        .select(
            "brand_id",
            "upload_a",
            "upload_b",
            "shared_lines",
            *cast_to_doubles("shared_sales"),
            "first_date",
            "last_date",
            ratio("shared_lines", F.least("size_a", "size_b")).alias("containment"),
        )
    )


def coverage_gaps(lines: DataFrame) -> DataFrame:
    """Return the date gaps between a brand's exports, treating each export as covering its first to last date."""
    date_ranges = (
        lines.groupBy(*EXPORT_KEY)
        .agg(
            F.min(date_of("day")).alias("first_date"),
            F.max(date_of("day")).alias("last_date"),
        )
        # Keep one range per start date, so each window partition below is bounded by the number of calendar days.
        .groupBy("brand_id", "first_date")
        .agg(F.max("last_date").alias("last_date"))
    )
    preceding_window = (
        Window.partitionBy("brand_id")
        .orderBy("first_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        date_ranges.select(
            "brand_id",
            F.date_add(F.max("last_date").over(preceding_window), 1).alias("gap_start"),
            F.date_sub("first_date", 1).alias("gap_end"),
        )
        .withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1)
        .where(F.col("gap_days") > 0)
    )
