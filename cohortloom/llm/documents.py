"""Document keys and shared helpers for filtering and deduplication.

A documents table has an integer ``doc_id`` and a ``text``. Both may be null or duplicated: null text is treated as
empty, null IDs sort last, and rows that share an ID are distinct documents if their texts differ.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.operators.salting import find_hot_keys, salted_join
from cohortloom.storage.folders import materialize

# Composite key that identifies a document and defines the corpus sort order. Its columns are never null.
KEY = ["_id", "_version"]
KEY_SCHEMA = "_id long, _version int"
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def key_columns() -> list[Column]:
    """Return the column expressions that compute ``KEY`` for a documents table."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("_id"),
        F.hash("doc_id", text_or_empty()).alias("_version"),
    ]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``KEY``, ``doc_id`` and a non-null ``text``. Other columns are dropped to avoid name collisions."""
    return documents.select(*key_columns(), "doc_id", text_or_empty())


def deduplicate_by_key(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key, chosen by the contents of the ``row`` struct. Duplicates are pruned before the shuffle."""
    tiebreaker = F.col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(tiebreaker))
    return rows.withColumn("turn", row_number).where(F.col("turn") == 1).drop("turn")


def exclude_by_key(
    documents: DataFrame, excluded: DataFrame, once: bool = False
) -> DataFrame:
    """Drop rows whose ``KEY`` is in ``excluded``, preserving all columns. If ``once``, also deduplicate by ``KEY``."""
    rows = documents.select(*key_columns(), F.struct("*").alias("row"))
    return (
        (deduplicate_by_key(rows, KEY) if once else rows)
        .join(excluded.select(*KEY), KEY, "anti")
        .select("row.*")
    )


def count_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def digest(text: Column | str = "text") -> Column:
    """Return the text's SHA-256 digest, truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("digest")


def with_first_of_class(
    rows: DataFrame, sort_key: Column, components: DataFrame
) -> DataFrame:
    """Add ``first``, the minimum ``sort_key`` in each row's equivalence class.

    Rows are in the same class if they share a ``digest`` or if ``components`` maps their digests to the same
    ``component``. A row with a null digest is a singleton. ``rows`` is read twice, so it should be materialized.
    Joins are salted to handle skew from large classes.
    """
    duplicates = materialize(
        rows.groupBy("digest")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("count"))
        .join(components, "digest", "left")
        .where((F.col("count") > 1) | F.col("component").isNotNull())
        .withColumn("component", F.coalesce("component", "digest"))
    )
    first_by_component = materialize(
        duplicates.groupBy("component").agg(
            F.min("first").alias("first"), F.count("*").alias("count")
        )
    )
    first_by_digest = salted_join(
        duplicates.select("digest", "component"),
        first_by_component,
        ["component"],
        find_hot_keys(first_by_component, ["component"]),
    )
    joined = salted_join(
        rows,
        first_by_digest.select("digest", "first"),
        ["digest"],
        find_hot_keys(duplicates, ["digest"]),
        "left",
    )
    return joined.withColumn("first", F.coalesce("first", sort_key))
