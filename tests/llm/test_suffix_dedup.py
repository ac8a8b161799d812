"""Tests comparing induced suffix sorting with a naive sort, and substring deduplication with a sliding-window scan."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.llm.suffix_array import permuted_lcp, suffix_array
from cohortloom.llm.suffix_dedup import SHARD_BYTES, remove_repeated_strings
from tests.llm.corpus import (
    Rows,
    replace_random_words,
    distinct_rows_by_id,
    edge_case_rows,
    random_text,
    table,
    collect_tuples,
)


def assert_suffix_array_and_lcp(text: bytes) -> None:
    symbols = np.frombuffer(text, np.uint8)
    suffixes = suffix_array(symbols)
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *suffixes], suffixes)
    ]
    assert permuted_lcp(symbols, suffixes)[suffixes].tolist() == expected_lcp


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=200).map(bytes),
    st.integers(1, 4),
)
def test_short_repetitive_strings(pattern, repeats):
    assert_suffix_array_and_lcp(pattern * repeats)


def test_strings_requiring_deep_recursion():
    fibonacci = [b"b", b"a"]
    while len(fibonacci[-1]) < 2000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    assert_suffix_array_and_lcp(fibonacci[-1])
    assert_suffix_array_and_lcp(
        " ".join(
            replace_random_words(random_text(1, 300), seed, 30) for seed in range(5)
        ).encode()
    )


def brute_force(rows: Rows, window_size: int) -> list[tuple]:
    seen_windows, results = set(), {}
    for doc_id, text in distinct_rows_by_id(rows):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen_windows:
                duplicate_mask[start : start + window_size] = True
            seen_windows.add(data[start : start + window_size])
        n_spans = int((np.diff(duplicate_mask.astype(int), prepend=0) == 1).sum())
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(data),
            int(duplicate_mask.sum()),
            n_spans,
            retained_bytes,
        )
    return sorted((results[row] for row in rows), key=repr)


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(100, SHARD_BYTES), (100, 1000), (13, 300)]
)
def test_substring_deduplication_matches_brute_force(spark, length, shard_bytes):
    passage = random_text(1, 80)
    line = random_text(2, 9)
    letters = "".join(random.Random(0).choices("abcdefgh", k=200))
    texts = [
        *[
            f"{random_text(seed, 30)} {passage} {random_text(seed + 100, 30)}"
            for seed in range(10, 40)
        ],
        *[
            f"{random_text(seed, 30)}\n{line}\n{random_text(seed + 100, 30)}"
            for seed in range(40, 70)
        ],
        *[replace_random_words(passage, seed, 2) for seed in range(10)],
        *[passage] * 300,
        # Matches of exactly 100 and 99 bytes, and one that would have to cross a document boundary.
        *[
            letters,
            f"<{letters[:100]}>",
            f"<{letters[101:]}>",
            letters[30:90],
            letters[90:150],
        ],
        *[
            "ab" * 50,
            "cd" * 51,
            "q" * 101,
            "word " * 700,
            "é" * 90,
            f"{random_text(3, 40)} {random_text(3, 40)}",
        ],
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    deduplicated_df = remove_repeated_strings(table(spark, rows), length, shard_bytes)
    assert collect_tuples(
        deduplicated_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept"
    ) == brute_force(rows, length)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(table(spark, [])).count() == 0
