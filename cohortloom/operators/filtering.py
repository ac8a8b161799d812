"""Filters for expensive computed columns and for key sets too large to broadcast."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each key sets a few bits in one 64-bit word of a Bloom filter, giving a false positive rate of about 1 in 300.
_KEYS_PER_WORD, _BITS_PER_KEY = 3, 5
_MAX_BITMAP_WORDS = 1 << 20


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``rows.where(condition)``, but block predicate pushdown to avoid parsing columns twice.

    Catalyst pushes a filter below the projection it depends on and inlines that projection's expressions. A scan
    cannot use a predicate on parsed text, so this only doubles the parsing cost. Exploding a single-element or null
    array filters the same rows without being pushed down, and still allows other pushdowns and column pruning.
    """
    return rows.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def prefilter_by_keys(
    rows: DataFrame, stored_keys: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Prefilter ``rows`` with a Bloom filter of ``stored_keys``, keeping all matches and a few false positives.

    ``rows`` is not shuffled. The key columns must have the same types on both sides.
    """
    num_words = min(stored_keys.count() // _KEYS_PER_WORD + 1, _MAX_BITMAP_WORDS)
    key_hash = F.xxhash64(*key_cols)
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    word_idx = F.shiftrightunsigned(key_hash, 32) % num_words
    mask = functools.reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_filter = stored_keys.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        (word_idx == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
        "semi",
    )
