"""Parse and clean raw export lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.caching import built_once
from cohortloom.functions.days import (
    DATE_FORMATS,
    INFERRED_FORMAT,
    ISO_FORMAT,
    parse_day,
)
from cohortloom.functions.values import null_if_missing, parse_amount
from cohortloom.operators.filtering import filter_without_pushdown
from cohortloom.operators.lookup import lookup, rows_per_key
from cohortloom.schema import (
    EXPORT_KEY,
    OPTIONAL_COLUMNS,
    POSITION_COLUMNS,
    REQUIRED_COLUMNS,
    require_columns,
)

_TEXT_COLUMNS = ("order_id", "customer_email", "product_title", *OPTIONAL_COLUMNS)


@built_once
def _column_parsers(day_format: str) -> dict[str, Column]:
    """Return the parsing expression for each column."""
    text_parsers = {name: null_if_missing(F.col(name)) for name in _TEXT_COLUMNS}
    return text_parsers | {
        "day": parse_day(F.col("day"), day_format),
        "total_sales": parse_amount(F.col("total_sales")),
    }


def parse_lines(raw_lines: DataFrame, day_format: str = ISO_FORMAT) -> DataFrame:
    """Parse the day and amount of every raw line. Missing and invalid values become null.

    Text is neither trimmed nor case-folded: "Ann@shop" and "ann@shop" are different customers.
    """
    require_columns(raw_lines, REQUIRED_COLUMNS)
    return raw_lines.withColumns(
        {
            name: expr
            for name, expr in _column_parsers(day_format).items()
            if name in raw_lines.columns
        }
    )


def is_empty() -> Column:
    """Return whether a parsed line has a zero amount and no title. A null amount is not zero. Never null."""
    return F.col("product_title").isNull() & F.col("total_sales").eqNullSafe(0)


def is_clean() -> Column:
    """Return whether a parsed line has a day and is not empty. Never null."""
    return F.col("day").isNotNull() & ~is_empty()


def is_identified() -> Column:
    """Return whether a row has a customer email. Anonymous lines are excluded from cohorts."""
    return F.col("customer_email").isNotNull()


def clean(raw_lines: DataFrame, day_format: str = ISO_FORMAT) -> DataFrame:
    """Parse lines and drop empty and undated ones. Anonymous lines, refunds and duplicates are kept."""
    return filter_without_pushdown(parse_lines(raw_lines, day_format), is_clean())


def parse_non_empty_lines(
    raw_lines: DataFrame, day_format: str = ISO_FORMAT
) -> DataFrame:
    """Parse non-empty lines, including undated ones, and add their ``day_format``. Pass ``INFERRED_FORMAT`` to infer it."""
    if day_format != INFERRED_FORMAT:
        return filter_without_pushdown(
            parse_lines(raw_lines, day_format), ~is_empty()
        ).withColumn("day_format", F.lit(day_format))
    parsed_except_day = (
        parse_lines(raw_lines.withColumn("written", F.col("day")))
        .withColumn("day", F.col("written"))
        .drop("written")
    )
    return with_inferred_days(
        filter_without_pushdown(parsed_except_day, ~is_empty()), ["brand_id"]
    )


def with_inferred_days(
    raw_lines: DataFrame, group_key: Sequence[str] = EXPORT_KEY
) -> DataFrame:
    """Parse ``day`` using the ``day_format`` inferred from the first parseable day per group (per export by default).

    Each group has a single format, so a day in any other format becomes null rather than being guessed.
    """
    raw_day = F.col("day")
    format_idx = F.coalesce(
        *[
            F.when(parse_day(raw_day, fmt).isNotNull(), idx)
            for idx, fmt in enumerate(DATE_FORMATS)
        ]
    )
    first_format_idx = F.min_by(
        "fitting", F.when(F.col("fitting").isNotNull(), F.struct(*POSITION_COLUMNS))
    )
    group_formats = (
        raw_lines.withColumn("fitting", format_idx)
        .groupBy(*group_key)
        .agg(
            F.get(F.lit(list(DATE_FORMATS)), first_format_idx).alias("day_format"),
            rows_per_key(),
        )
    )
    parsed_day = F.coalesce(
        *[
            F.when(F.col("day_format") == fmt, parse_day(raw_day, fmt))
            for fmt in DATE_FORMATS
        ]
    )
    return lookup(
        raw_lines, group_formats, group_key, spread_by=POSITION_COLUMNS
    ).withColumn("day", parsed_day)
