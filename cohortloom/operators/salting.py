"""Salted joins that mitigate skew by distributing each hot key's rows across tasks."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.session import shuffle_partitions
from cohortloom.storage.folders import input_bytes

# A key that is not listed as hot either has few rows or accounts for less than 1 / ``MOST_HOT_KEYS`` of all rows.
MOST_HOT_KEYS = 10_000
ROWS_PER_SALT = 250
# Session config key for the maximum size of a stored table to broadcast.
BROADCAST_BYTES = "spark.cohortloom.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 4 << 20

# Maps each hot key's hash to its number of salt buckets.
HotKeys = dict[int, int]


def find_hot_keys(
    key_counts: DataFrame, key_cols: Sequence[str], count_col: str = "count"
) -> HotKeys:
    """Return salt bucket counts for the most frequent keys, given one row per key with its count in ``count_col``."""
    max_salts = shuffle_partitions(key_counts.sparkSession)
    candidates = key_counts.where(F.col(count_col) > ROWS_PER_SALT).select(
        F.xxhash64(*key_cols), count_col
    )
    top_keys = candidates.orderBy(F.desc(count_col)).limit(MOST_HOT_KEYS).collect()
    return {
        key_hash: min(max_salts, -(-row_count // ROWS_PER_SALT))
        for key_hash, row_count in top_keys
    }


def salted_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    key_cols: Sequence[str],
    hot_keys: HotKeys | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup_table`` on ``key_cols``, salting hot keys. Supports inner, left, semi and anti joins.

    A hot key's rows are distributed across its salt buckets, and its lookup rows are replicated to each bucket. The
    choice of hot keys affects only task balance, never the result. If ``hot_keys`` is omitted, ``rows`` is scanned an
    extra time to find them.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(rows.groupBy(*key_cols).count(), key_cols)
    if not hot_keys:
        return rows.join(lookup_table, list(key_cols), how)
    hot_keys_json = F.lit(
        json.dumps(
            [
                {"_key_hash": key_hash, "_salts": num_salts}
                for key_hash, num_salts in hot_keys.items()
            ]
        )
    )
    salt_counts = rows.sparkSession.range(1, numPartitions=1).select(
        F.inline(
            F.from_json(hot_keys_json, "array<struct<_key_hash: long, _salts: int>>")
        )
    )

    def with_salt_counts(df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(salt_counts),
            F.xxhash64(*key_cols) == F.col("_key_hash"),
            "left",
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    salted = with_salt_counts(rows).select(
        *rows.columns, F.pmod(F.hash(*rows.columns), num_salts).alias("_salt")
    )
    replicated = with_salt_counts(lookup_table).select(
        *lookup_table.columns,
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
    )
    return salted.join(replicated, [*key_cols, "_salt"], how).drop("_salt")


def is_broadcastable(stored_df: DataFrame) -> bool:
    """Check whether the files of the table backing ``stored_df`` are small enough to broadcast."""
    return input_bytes(stored_df) <= int(
        stored_df.sparkSession.conf.get(BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES))
    )


def balanced_join(
    rows: DataFrame, stored_df: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a selection from a stored table, broadcasting if the table is small and salting otherwise."""
    if is_broadcastable(stored_df):
        return rows.join(F.broadcast(stored_df), list(key_cols), how)
    return salted_join(rows, stored_df, key_cols, how=how)
