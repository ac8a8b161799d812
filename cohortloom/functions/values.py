"""Parse the string and monetary fields of a sales export."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortloom.functions.caching import built_once

# Tokens that spreadsheets and data tools use for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Amounts stay decimal until the final division, so sums do not depend on how rows are partitioned.
AMOUNT_TYPE = "decimal(18,4)"

_NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER_PATTERN = _NUMBER_PATTERN + r" *\z"
_SCIENTIFIC_NUMBER_PATTERN = _NUMBER_PATTERN + r"[eE][+-]?\d+ *\z"
_ROUND_TO_ZERO_THRESHOLD = 1e-5


@built_once
def _missing_literals() -> list[Column]:
    return [F.lit(token) for token in MISSING_TOKENS]


def null_if_missing(text: Column) -> Column:
    """Return the text unchanged, or null if it exactly matches one of ``MISSING_TOKENS``."""
    return F.when(~text.isin(*_missing_literals()), text)


def parse_amount(text: Column) -> Column:
    """Parse an amount, rounding half away from zero to four decimals; null if non-numeric or of magnitude >= 10^14."""
    amount = text.try_cast(AMOUNT_TYPE)
    # Rounding 1e-99999999 as a decimal would fully expand the exponent, so detect such tiny values as doubles.
    rounds_to_zero = F.abs(text.try_cast("double")) < _ROUND_TO_ZERO_THRESHOLD
    scientific = F.when(rounds_to_zero, F.lit(0).cast(AMOUNT_TYPE)).otherwise(amount)
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), amount).when(
        text.rlike(_SCIENTIFIC_NUMBER_PATTERN), scientific
    )


def sum_or_zero(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    dividend, divisor = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def cast_to_doubles(*names: str) -> list[Column]:
    """Cast the named exact numeric columns to double, the output type for monetary values."""
    return [F.col(name).cast("double").alias(name) for name in names]


def normalize_email(email: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters. Non-ASCII letters are unchanged."""
    return F.translate(
        F.trim(email), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
