"""Strict parsing of JSON objects, since Spark's built-in JSON functions are lenient."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one valid JSON object. The result is never null.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an array and
    followed by a sentinel element containing the text's hash. The sentinel is parsed back only if the text has no
    trailing content.
    """
    checksum = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_seal":"'), checksum, F.lit('"}]'))
    parsed_checksum = F.get(
        F.from_json(wrapped, "array<struct<_seal:string>>", _STRICT_JSON_OPTIONS), 1
    )["_seal"]
    return F.coalesce(
        text.rlike(r"\A[ \t\r\n]*+\{") & (parsed_checksum == checksum), F.lit(False)
    )


def extract_identifier_fields(text: Column, keys: Sequence[str]) -> dict[str, Column]:
    """Extract each top-level key's last value as a string; null unless it is a non-empty string or non-zero integer."""
    as_strings = F.from_json(
        text, ", ".join(f"{key} string" for key in keys), _STRICT_JSON_OPTIONS
    )
    as_variants = F.from_json(
        text, ", ".join(f"{key} variant" for key in keys), _STRICT_JSON_OPTIONS
    )

    def extract_identifier(key: str) -> Column:
        # If a value cannot be stored as a variant, ``as_variants`` keeps the key's previous value, hence the comparison.
        is_string = (F.schema_of_variant(as_variants[key]) == "STRING") & (
            as_variants[key].cast("string") == as_strings[key]
        )
        is_valid = F.when(is_string, as_strings[key] != "").otherwise(
            as_strings[key].rlike(r"\A-?[1-9]\d*\z")
        )
        return F.when(is_valid, as_strings[key])

    return {key: extract_identifier(key) for key in keys}
