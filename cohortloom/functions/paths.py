"""Encode column values as safe path components."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common file systems limit file names to 255 bytes.
_MAX_NAME_LENGTH = 160


def _percent_encode(text: Column) -> Column:
    return F.replace(
        F.replace(F.url_encode(text), F.lit("+"), F.lit("%20")),
        F.lit("*"),
        F.lit("%2A"),
    )


def partition_dir_name(column: str) -> Column:
    """Build a ``column=value`` directory name that is unique per value and safe from path traversal."""
    value = _percent_encode(F.col(column))
    digest = F.concat(F.lit("sha256="), F.sha2(value, 256))
    return F.concat(
        F.lit(f"{column}="),
        F.when(F.length(value) <= _MAX_NAME_LENGTH, value).otherwise(digest),
    )


def url_to_path(url: Column) -> Column:
    """Encode a URL as a relative path, splitting long URLs into nested directories."""
    encoded_url = F.regexp_replace(
        _percent_encode(url), f"(.{{{_MAX_NAME_LENGTH}}})", "$1/+"
    )
    bucket = F.hex(F.pmod(F.xxhash64(url), F.lit(16)))
    return F.concat(bucket, F.lit("/url="), encoded_url, F.lit(".bin"))


def path_to_url(path: Column) -> Column:
    """Decode the URL that ``url_to_path`` encoded at the end of ``path``."""
    encoded_url = F.regexp_replace(
        F.substring_index(path, "/url=", -1), r"/\+|\.bin\z", ""
    )
    return F.url_decode(encoded_url)
