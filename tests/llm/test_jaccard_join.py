"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from cohortloom.llm.jaccard_join import (
    ParityKeyScheme,
    drop_near_duplicates,
    find_jaccard_components,
)
from cohortloom.llm.linking import SimilarityConfig, build_parity_sketches
from tests.llm.corpus import (
    Rows,
    replace_random_words,
    edge_case_rows,
    random_text,
    shingle_set,
    table,
    collect_tuples,
)


def brute_force(rows: Rows) -> list[tuple]:
    shingle_sets = [shingle_set(text) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    min_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return sorted(
        (
            (doc_id, len(shingles), min_id)
            for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
        ),
        key=repr,
    )


def first_words(text: str, num_words: int) -> str:
    return " ".join(text.split(" ")[:num_words])


def test_connected_components_match_brute_force(spark):
    long_text = random_text(1, 700)
    base_text = random_text(2, 150)
    texts = [
        # 120 of 160 shingles is exactly the threshold, across two size bands, and 119 of 160 is just below it.
        *[first_words(random_text(3, 164), num_words) for num_words in (164, 124)],
        *[first_words(random_text(4, 164), num_words) for num_words in (164, 123)],
        # A transitive chain whose endpoints are not similar to each other.
        *[first_words(long_text, num_words) for num_words in (700, 560, 450, 360, 290)],
        # Far more variants than fit in a block: some match the base text, some only each other, and some nothing.
        *[replace_random_words(base_text, seed, seed % 8) for seed in range(120)],
        *[
            replace_random_words(replace_random_words(base_text, 500, 7), seed, 1)
            for seed in range(200, 206)
        ],
        *[base_text] * 300,
        *["one two", "ONE\ttwo ", "two one", "one two three", "École x", "école x"],
        *["a a a a a a", "a a a a a", "a a a a"],
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows()]
    result = find_jaccard_components(table(spark, rows), block_texts=8)
    assert collect_tuples(
        result, "doc_id", "n_shingles", "component_id"
    ) == brute_force(rows)


@pytest.mark.parametrize(
    "threshold", [Fraction(2, 5), Fraction(3, 4), Fraction(9, 10), Fraction(1)]
)
def test_similar_sets_share_more_keys_than_can_be_pruned(threshold):
    rng = random.Random(0)
    scheme = ParityKeyScheme(SimilarityConfig(1, threshold))
    for _ in range(300):
        words = [
            f"w{rng.getrandbits(40)}"
            for _ in range(rng.choice([1, 2, 5, 127, 129, 171, 256, 257, 340, 2000]))
        ]
        max_difference = int(len(words) * (1 - threshold))
        offset = rng.choice([0, max_difference, rng.randint(0, max_difference)])
        keys, rows = scheme.keys(
            pa.array(
                [
                    " ".join(words[offset:]),
                    " ".join(words[: len(words) - max_difference + offset]),
                ]
            )
        )
        by_band = Counter(
            key & 63
            for key in set(keys[rows == 0].tolist()) & set(keys[rows == 1].tolist())
        )
        assert any(
            num_shared >= 2 ** (band - 3) for band, num_shared in by_band.items()
        )


def test_sketch_hamming_distance_is_tight_lower_bound_on_symmetric_difference():
    shingle_sets = (
        SimilarityConfig()
        .sets(
            pa.array(
                [
                    replace_random_words(random_text(1, 400), seed, seed)
                    for seed in range(20)
                ]
            )
        )
        .lists()
    )
    sketches = build_parity_sketches(shingle_sets)
    for shingles, sketch in zip(shingle_sets, sketches):
        difference = len(set(shingles) ^ set(shingle_sets[0]))
        assert (
            0.8 * difference
            <= sum(int(word).bit_count() for word in sketch ^ sketches[0])
            <= difference
        )


def test_empty_input_returns_no_rows_and_preserves_columns(spark):
    empty_df = table(spark, [])
    deduplicated = drop_near_duplicates(empty_df)
    assert (deduplicated.columns, deduplicated.count()) == (empty_df.columns, 0)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_jaccard_components(table(spark, []), threshold=0)
