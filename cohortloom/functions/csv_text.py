"""Column expressions for parsing and writing the CSV dialect of shop exports.

Spark's CSV source requires one schema and one encoding for all files in a scan, binds columns by position, and
cannot detect truncated files. Exports vary in all three respects, so they are parsed with regular expressions
instead. The patterns never backtrack, so matching runs in linear time and needs no stack.

The dialect: fields are comma-delimited, and records end with LF, CRLF or CR. Blank lines are skipped. A field that
starts with a quote extends to its closing quote, a doubled quote inside it is an escaped quote, and text after the
closing quote is appended. Other quotes and all backslashes are literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?>(?:"{_QUOTED_TEXT}"|(?!"))[^,\r\n]*)'
_BLANK_LINES = r"(?:[ \t]*+[\r\n]++)*+"
_NEXT_RECORD = rf"\G{_BLANK_LINES}(?![ \t]*+\z)({_FIELD}(?:,{_FIELD})*+)"


def has_unclosed_quote(text: Column) -> Column:
    """Return whether the text ends inside a quoted field."""
    return ~text.rlike(rf"\A{_FIELD}(?:[,\r\n]{_FIELD})*+\z")


def is_blank(text: Column) -> Column:
    """Return whether the text contains no records."""
    return text.rlike(r"\A[ \t\r\n]*+\z")


def fits_width(text: Column, width: Column) -> Column:
    """Return whether all quotes are closed and no record has a non-empty field beyond the first ``width``."""
    pattern = F.concat(
        F.lit(rf"\A(?:{_FIELD}(?:,{_FIELD}){{0,"),
        (width - 1).cast("string"),
        F.lit(r'}+(?:,(?:"")?+)*+(?:[\r\n]++|\z))*+\z'),
    )
    return F.regexp_like(text, pattern)


def first_record(text: Column) -> Column:
    """Extract the first record as a string."""
    return F.regexp_extract(text, _NEXT_RECORD, 1)


def data_records(text: Column) -> Column:
    """Extract all records after the header as an array of strings."""
    after_header = F.regexp_replace(text, _NEXT_RECORD.replace(r"\G", r"\A"), "")
    return F.regexp_extract_all(after_header, F.lit(_NEXT_RECORD), 1)


def raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape the doubled quotes inside them."""
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)


def quote_field(value: Column) -> Column:
    """Format a value as a CSV field, quoting it only when necessary."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike(r'[,"\r\n]'), quoted).otherwise(value)
