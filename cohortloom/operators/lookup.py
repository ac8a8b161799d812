"""A many-to-one lookup join that handles skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.storage.folders import materialize

# Hot keys are the most frequent keys that meet the row threshold. Any other key is either below the threshold or
# accounts for less than 1 / ``MOST_HOT_KEYS`` of all rows.
MOST_HOT_KEYS = 10_000
MIN_HOT_KEY_ROWS = 1_000
_WEIGHT = "_rows_per_key"


def rows_per_key(count: Column | None = None) -> Column:
    """Return the per-key row count column that ``lookup`` requires: ``count`` if given, else a count aggregate."""
    return (F.count("*") if count is None else count).alias(_WEIGHT)


def lookup(
    rows: DataFrame, details: DataFrame, key: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join ``details``, which has one row per ``key`` and a ``rows_per_key`` column, to ``rows``.

    Hot keys are resolved by a broadcast join. Rows with a hot or null key then need no match in the main join, so
    they are salted with a hash of the ``spread_by`` columns to balance its shuffle. Other rows join on the plain key.
    """
    value_cols = [name for name in details.columns if name not in (*key, _WEIGHT)]
    # Materialize the salt with the details: as a literal it would be constant-folded out of the shuffle key.
    materialized = materialize(details.withColumn("_salt", F.lit(0)))
    top_keys = (
        materialized.where(F.col(_WEIGHT) >= MIN_HOT_KEY_ROWS)
        .orderBy(F.desc(_WEIGHT))
        .limit(MOST_HOT_KEYS)
    )
    hot_details = top_keys.select(*key, F.struct(*value_cols).alias("_hot"))
    is_hot_or_null_key = F.greatest(
        F.col("_hot").isNotNull(), *[F.col(name).isNull() for name in key]
    )
    return (
        rows.join(F.broadcast(hot_details), list(key), "left")
        .withColumn(
            "_salt", F.when(is_hot_or_null_key, F.hash(*spread_by)).otherwise(0)
        )
        .join(materialized, [*key, "_salt"], "left")
        .select(
            *rows.columns,
            *[F.coalesce(F.col("_hot")[name], name).alias(name) for name in value_cols],
        )
    )
