"""Column expressions for sale dates and calendar months.

Timestamps are wall-clock values (``timestamp_ntz``) and are never converted to time-zone-aware timestamps, so results
do not depend on the session time zone. Months are represented as consecutive integers, so a month offset is a simple
subtraction.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortloom.schema import require_known

# Sale dates are limited to the years 1678 to 2261, which bounds the size of every daily or monthly table.
_YEAR_PATTERN = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_TIME_PATTERN = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_ISO_DATE_PATTERN = (
    rf"\A *{_YEAR_PATTERN}-\d\d-\d\d(?:{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}?)? *\z"
)

# Spreadsheet date formats, each mapped to a regex and a replacement that reorders its groups as year-month-day.
_SPREADSHEET_DATE_FORMATS = {
    "M/d/yyyy": (rf"\A *(\d\d?)/(\d\d?)/({_YEAR_PATTERN}) *\z", "$3-$1-$2"),
    "d.M.yyyy": (rf"\A *(\d\d?)\.(\d\d?)\.({_YEAR_PATTERN}) *\z", "$3-$2-$1"),
}
ISO_FORMAT = "iso"
DATE_FORMATS = (ISO_FORMAT, *_SPREADSHEET_DATE_FORMATS)
# Sentinel: infer the format from each brand's first parseable date.
INFERRED_FORMAT = "inferred"


def parse_day(text: Column, day_format: str = ISO_FORMAT) -> Column:
    """Parse text in ``day_format`` as a ``timestamp_ntz``, returning null for a format mismatch or an invalid date.

    A trailing UTC offset on an ISO timestamp is ignored, so a sale stays in the month the shop booked it in.
    """
    require_known("day format", [day_format], DATE_FORMATS)
    if day_format == ISO_FORMAT:
        pattern = _ISO_DATE_PATTERN
        without_offset = F.substring_index(
            F.substring_index(F.substring_index(text, "-", 3), "+", 1), "Z", 1
        )
        normalized = F.when(F.octet_length(text) == len("yyyy-MM-dd"), text).otherwise(
            without_offset
        )
    else:
        pattern, replacement = _SPREADSHEET_DATE_FORMATS[day_format]
        normalized = F.regexp_replace(text, pattern, replacement)
    return F.when(text.rlike(pattern), normalized.try_cast("timestamp_ntz"))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_of(column_name: str) -> Column:
    """Cast the named timestamp column to a date."""
    return F.col(column_name).cast("date")


def month_number(day: Column | str) -> Column:
    """Return the number of calendar months since January of year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(month_num: Column) -> Column:
    """Convert a month number to the first day of that month."""
    return F.make_date(
        F.floor(month_num / 12).cast("int"), month_num % 12 + 1, F.lit(1)
    )


def month_label(month_num: Column) -> Column:
    """Format a month number as ``yyyy-MM``."""
    return F.concat(
        F.floor(month_num / 12).cast("string"),
        F.lit("-"),
        F.lpad((month_num % 12 + 1).cast("string"), 2, "0"),
    )


def format_run_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss`` for use in file names."""
    return F.translate(
        F.substring(timestamp.cast("string"), 1, len("yyyy-MM-dd HH:mm:ss")), " -:", "_"
    )
