"""Token counts as an exact histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. Suffix sums over these rows then give the total,
any quantile, and the tokens retained under any context limit, without rescanning the texts.
"""

import base64
import os
from collections.abc import Iterator, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.values import sum_or_zero
from cohortloom.llm.documents import text_or_empty
from cohortloom.operators.running import after, before, overall, with_running_aggregates

# The default vocabulary file in TOKENIZER_DIR and its pre-tokenization pattern. The pattern matches long runs of
# whitespace in blocks, which gives the same splits without overflowing the regex engine's stack.
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"
MAX_RANK_FILE_BYTES = 64 << 20


def read_ranks(rank_file: str | None = None) -> dict[bytes, int]:
    """Read a byte-level BPE vocabulary from a driver-local file with one base64 token and its rank per line."""
    if rank_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a rank file, or set TOKENIZER_DIR")
    path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
    if path.stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }


def count_tokens(
    documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` per row, treating null texts as empty and special tokens as plain text."""
    vocabulary = documents.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("long")
    def encoded_length(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=pattern,
            mergeable_ranks=vocabulary.value,
            special_tokens={},
        )
        for texts in batches:
            tokens = (
                encoding.encode_to_numpy(text.as_py(), disallowed_special=())
                for text in texts
            )
            yield pa.array(map(len, tokens), pa.int64())

    return documents.select("doc_id", encoded_length(text_or_empty()).alias("n_tokens"))


def build_length_histogram(lengths: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``. Duplicate rows are counted, and empty input gives an empty histogram.

    - ``n_docs``: the number of documents of this length. ``previous_length``: the next shorter observed length, or -1.
    - ``docs_at_least`` and ``tokens_at_least``: suffix sums over this and all greater lengths.
    - ``truncated_tokens``: the corpus token count if every document is truncated to this length.
    - ``quantile``: the fraction of documents up to this length. ``total_docs`` and ``total_tokens``: corpus totals.
    """
    length, count = F.col("n_tokens"), F.col("n_docs")
    cumulative = with_running_aggregates(
        lengths.groupBy("n_tokens")
        .agg(F.count("*").alias("n_docs"))
        .withColumn("corpus", F.lit(0)),
        ["corpus"],
        ["n_tokens"],
        shorter=before(F.max, length),
        docs_beyond=after(F.sum, count),
        tokens_beyond=after(F.sum, count * length),
        total_docs=overall(F.sum, count),
        total_tokens=overall(F.sum, count * length),
    )
    docs_beyond = F.col("docs_beyond")
    tokens_beyond = F.col("tokens_beyond")
    return cumulative.select(
        "n_tokens",
        "n_docs",
        F.coalesce("shorter", F.lit(-1)).alias("previous_length"),
        (docs_beyond + count).alias("docs_at_least"),
        (tokens_beyond + count * length).alias("tokens_at_least"),
        (F.col("total_tokens") - tokens_beyond + docs_beyond * length).alias(
            "truncated_tokens"
        ),
        ((F.col("total_docs") - docs_beyond) / F.col("total_docs")).alias("quantile"),
        "total_docs",
        "total_tokens",
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the truncated documents and the retained and dropped tokens for each ``context_limit``."""
    limit = F.col("context_limit")
    length = F.col("n_tokens")
    count = F.col("n_docs")
    is_first_over_limit = (F.col("previous_length") <= limit) & (limit < length)
    tokens_lost = sum_or_zero(
        F.when(
            is_first_over_limit,
            F.col("tokens_at_least") - limit * F.col("docs_at_least"),
        )
    )
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(sorted(set(limits))).cast("array<long>"))
        )
        .where(is_first_over_limit | (F.col("docs_at_least") == count))
        .groupBy("context_limit")
        .agg(
            sum_or_zero(F.when(is_first_over_limit, F.col("docs_at_least"))).alias(
                "docs_cut"
            ),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the nearest-rank quantile of ``n_tokens`` for each probability (``share``) from 0 to 1."""
    exact_probabilities = F.lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(13, 12)>"
    )
    rank = F.greatest(F.ceil(F.col("share") * F.col("total_docs")), F.lit(1))
    n_shorter_docs = F.col("total_docs") - F.col("docs_at_least")
    return (
        histogram.withColumn("share", F.explode(exact_probabilities))
        .where((n_shorter_docs < rank) & (rank <= n_shorter_docs + F.col("n_docs")))
        .select(F.col("share").cast("double"), "n_tokens")
    )
