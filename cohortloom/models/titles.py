"""Map the spelling, size and personalised variants of a product to one canonical title."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortloom.operators.lookup import lookup, rows_per_key
from cohortloom.schema import POSITION_COLUMNS
from cohortloom.storage.folders import materialize

# How shops mark a personalised item: one of these words, then the customer's text in quotes or after a colon.
_PERSONALISATION = r"""(?is)[ ,(-]+(?:engraved|engraving|monogrammed|monogram|personali[sz]ed|embroidered) ?[:"'“].*"""
# Sizes, measurements and pack counts. Colours, refills and editions are treated as separate products.
_SIZE_WORD = r"mini|small|medium|large|(?:extra|x)[- ](?:small|large)|x{1,3}[sl]|[2-5]xl|[sml][/\\](?:[ml]|xl)"
_MEASURE = r"""\d+(?:[.,]\d+)? ?(?:"|inch|cm|mm|ml|cl|oz|kg|g)|\d+[- ]?pack"""
_SIZE = rf"(?:{_SIZE_WORD}|{_MEASURE})"
_LEADING_SIZES = rf"(?i)\A(?:{_SIZE} )++"
_TRAILING_SIZES = (
    rf"(?i)(?:[ ,/(-]++(?:size )?{_SIZE}\)?|(?:,| -| /| size) [sml](?![^ ,]))++\z"
)


def _strip_pattern(title: Column, pattern: str) -> Column:
    """Remove matches of the pattern from the title, unless the result would be empty."""
    return F.coalesce(F.nullif(F.regexp_replace(title, pattern, ""), F.lit("")), title)


@F.pandas_udf(StringType())
def _normalize_titles(titles: pd.Series) -> pd.Series:
    """Apply NFKC normalization and case folding. A collation could also ignore these differences, but slows joins."""
    return titles.str.normalize("NFKC").str.casefold()


def canonical_titles(lines: DataFrame) -> DataFrame:
    """Return one row per brand and title in the clean lines, with its product's ``canonical_title``.

    Two titles are the same product if they match after removing personalisation and sizes, ignoring case, whitespace
    and Unicode form. The canonical title is the product's best-selling title, preferring one without a size.
    ``variant`` describes how a title differs from it: ``personalised``, ``size``, ``spelling`` or ``none``.
    """
    titles = materialize(
        lines.where(F.col("product_title").isNotNull())
        .groupBy("brand_id", "product_title")
        .agg(F.count("*").alias("n_lines"))
        .withColumn(
            "tidy",
            _strip_pattern(
                F.regexp_replace("product_title", r"(?U)\s+", " "), r"\A | \z"
            ),
        )
        .withColumn("plain", _strip_pattern(F.col("tidy"), _PERSONALISATION))
        .withColumn(
            "base",
            _strip_pattern(
                _strip_pattern(F.col("plain"), _TRAILING_SIZES), _LEADING_SIZES
            ),
        )
        .withColumns(
            {
                "product": _normalize_titles("base"),
                "article": _normalize_titles("plain"),
            }
        )
    )
    is_personalised = F.col("plain") != F.col("tidy")
    has_size = F.col("base") != F.col("plain")
    best_title = F.max(
        F.struct(~is_personalised, ~has_size, "n_lines", "plain", "article")
    )
    products = titles.groupBy("brand_id", "product").agg(
        best_title.alias("best"), rows_per_key()
    )
    variant = (
        F.when(F.col("product_title") == F.col("best.plain"), "none")
        .when(is_personalised, "personalised")
        .when(F.col("article") != F.col("best.article"), "size")
        .otherwise("spelling")
    )
    joined = lookup(
        titles, products, ["brand_id", "product"], spread_by=["product_title"]
    )
    canonical_title = F.col("best.plain").alias("canonical_title")
    return joined.select(
        "brand_id",
        "product_title",
        canonical_title,
        variant.alias("variant"),
        "n_lines",
    )


def with_canonical_titles(lines: DataFrame) -> DataFrame:
    """Replace each title in the clean lines with its canonical title, for use in product-level reports."""
    join_key = ["brand_id", "product_title"]
    title_mapping = canonical_titles(lines).select(
        *join_key, "canonical_title", rows_per_key(F.col("n_lines"))
    )
    joined = lookup(lines, title_mapping, join_key, spread_by=POSITION_COLUMNS)
    return joined.withColumn("product_title", F.col("canonical_title")).drop(
        "canonical_title"
    )
