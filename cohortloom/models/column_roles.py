"""Detect renamed export columns from their values.

Files with all five required columns provide the value distribution of each one, and of non-required columns. When a
file is missing a required column, each non-required column is scored by how well its values match the missing one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.functions.values import ratio
from cohortloom.operators.filtering import filter_without_pushdown
from cohortloom.schema import REQUIRED_COLUMNS
from cohortloom.sources.csv_exports import (
    field_value,
    inspect_files,
    is_readable,
    missing_columns,
    split_records,
)
from cohortloom.storage.folders import materialize

# A column's scores sum to at most 1, so with a threshold above 0.5 it can match only one required column.
MIN_CONFIDENCE = 0.6
_OTHER_ROLE = "other"

# Value types used to distinguish columns. The first matching pattern takes precedence.
_VALUE_TYPE_PATTERNS = {
    "digits": r"\A-?\d+\z",
    "decimal": r"\A[$€£]?[+-]?[\d,]*[.,]\d+\z",
    "date": r"\A\d{1,4}[-/.]\d\d?[-/.]\d{1,4}(?:[ T]\d|\z)",
    "address": r"\A[^@\s]++@\S+\z",
    "code": r"\A\S*\d\z",
    "capitals": r"\A\p{Lu}+\z",
    "word": r"\A\S+\z",
    "name": r"\p{Lu}",
}


def _value_shape(value: Column) -> Column:
    """Return a value's shape: its type and log2 length bucket. There are fewer than 300 distinct shapes."""
    text = F.trim(value)
    value_type = F.coalesce(
        *[
            F.when(text.rlike(pattern), name)
            for name, pattern in _VALUE_TYPE_PATTERNS.items()
        ],
        F.lit("prose")
    )
    return F.concat(value_type, F.floor(F.log2(F.length(text) + 1)).cast("string"))


def _count_column_shapes(files: DataFrame) -> DataFrame:
    """Count values by shape for each column of each readable file. Missing values have a null shape."""
    readable_files = filter_without_pushdown(
        inspect_files(files), is_readable()
    ).withColumn("lacks", missing_columns(F.col("header")))
    return (
        split_records(readable_files)
        .select(
            "url",
            "lacks",
            "header",
            "fields",
            F.posexplode("header").alias("index", "name"),
        )
        .where(F.array_position("header", F.col("name")) == F.col("index") + 1)
        .withColumn("value", field_value(F.get("fields", "index")))
        .groupBy(
            "url", "lacks", "index", "name", _value_shape(F.col("value")).alias("shape")
        )
        .agg(F.count("value").alias("n_values"))
    )


def _estimate_role_probabilities(shape_counts: DataFrame) -> DataFrame:
    """Return a map from role to posterior probability for each shape, assuming a uniform prior over roles."""
    role = F.when(F.col("name").isin(*REQUIRED_COLUMNS), F.col("name")).otherwise(
        _OTHER_ROLE
    )
    return (
        shape_counts.where((F.array_size("lacks") == 0) & F.col("shape").isNotNull())
        .groupBy(role.alias("role"), "shape")
        .agg(F.sum("n_values").alias("n_values"))
        .withColumn(
            "likelihood",
            ratio("n_values", F.sum("n_values").over(Window.partitionBy("role"))),
        )
        .withColumn(
            "chance",
            ratio("likelihood", F.sum("likelihood").over(Window.partitionBy("shape"))),
        )
        .groupBy("shape")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("role", "chance"))).alias(
                "chances"
            )
        )
    )


def find_renamed_columns(files: DataFrame) -> DataFrame:
    """Return one row per readable file and ``required_column`` missing from its header.

    ``source_column`` is the best match, reported with its 1-based ``column_no``, value count and ``confidence``.
    All four are null if no column matches, for example when the column is absent rather than renamed.
    """
    shape_counts = materialize(_count_column_shapes(files))
    probability = F.coalesce(
        F.try_element_at("chances", F.col("required_column")), F.lit(0.0)
    )
    scored_columns = (
        shape_counts.withColumn("required_column", F.explode("lacks"))
        .join(F.broadcast(_estimate_role_probabilities(shape_counts)), "shape", "left")
        .groupBy("url", "required_column", "name", "index")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.round(
                ratio(F.sum(F.col("n_values") * probability), F.sum("n_values")), 6
            ).alias("confidence"),
        )
    )
    is_match = ~F.col("name").isin(*REQUIRED_COLUMNS) & (
        F.col("confidence") >= MIN_CONFIDENCE
    )
    candidate = F.struct(
        F.col("name").alias("source_column"),
        (F.col("index") + 1).alias("column_no"),
        "n_values",
        "confidence",
    )
    best_match = F.max_by(
        candidate, F.when(is_match, F.struct("confidence", -F.col("index")))
    )
    return (
        scored_columns.groupBy("url", "required_column")
        .agg(best_match.alias("best"))
        .select("url", "required_column", "best.*")
    )
