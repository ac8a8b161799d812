"""Tests comparing token counts with a reference tokenizer, and the length histogram with plain Python sums."""

import math
import os

import pytest
from tokenizers import Tokenizer

from cohortloom.llm.token_counts import (
    build_length_histogram,
    compute_length_quantiles,
    read_ranks,
    count_tokens,
    compute_truncation_totals,
)
from tests.llm.corpus import edge_case_rows, table, collect_tuples

LENGTHS = [0, 0, 1, 5, 5, 5, 6, 40, 41, 1000]


@pytest.fixture(scope="module")
def histogram(spark):
    return build_length_histogram(
        spark.createDataFrame([(length,) for length in LENGTHS], "n_tokens long")
    )


def test_token_counts_match_reference_tokenizer(spark):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens = True
    rows = [
        (1, "It's 12  o'clock.\n"),
        (2, "<|endoftext|>"),
        (3, " " * 2_000_000 + "x"),
        (4, "ab" * 600_000),
    ]
    rows += edge_case_rows()
    expected = [
        (doc_id, len(reference_tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert collect_tuples(
        count_tokens(table(spark, rows), read_ranks()), "*"
    ) == sorted(expected, key=repr)


def test_histogram_has_cumulative_totals_for_each_length(histogram):
    rows = histogram.orderBy("n_tokens").collect()
    assert [(row.n_tokens, row.n_docs) for row in rows] == [
        (n, LENGTHS.count(n)) for n in sorted(set(LENGTHS))
    ]
    for row in rows:
        tail_lengths = [length for length in LENGTHS if length >= row.n_tokens]
        assert (row.docs_at_least, row.tokens_at_least) == (
            len(tail_lengths),
            sum(tail_lengths),
        )
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in LENGTHS
        )
        assert row.quantile == sum(length <= row.n_tokens for length in LENGTHS) / 10
        assert (row.total_docs, row.total_tokens) == (10, sum(LENGTHS))


def test_truncation_totals_support_arbitrary_context_limits(histogram):
    limits = [0, 1, 3, 5, 999, 1000, 4096]
    retained_tokens = {
        limit: sum(min(length, limit) for length in LENGTHS) for limit in limits
    }
    expected = [
        (
            limit,
            sum(n > limit for n in LENGTHS),
            retained_tokens[limit],
            sum(LENGTHS) - retained_tokens[limit],
        )
        for limit in limits
    ]
    assert sorted(compute_truncation_totals(histogram, limits).collect()) == expected


def test_quantiles_are_exact(histogram):
    expected = [
        (percentile / 100, LENGTHS[max(math.ceil(percentile / 10), 1) - 1])
        for percentile in (0, 20, 30, 31, 70, 100)
    ]
    assert (
        sorted(
            compute_length_quantiles(
                histogram, [quantile for quantile, _ in expected]
            ).collect()
        )
        == expected
    )


def test_empty_input_returns_empty_histogram(spark):
    assert (
        build_length_histogram(count_tokens(table(spark, []), read_ranks())).count()
        == 0
    )
