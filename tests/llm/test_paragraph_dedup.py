"""Test paragraph deduplication against a brute-force all-pairs comparison and on embedded duplicate passages."""

import itertools
import random
import textwrap

import pyarrow as pa
import pytest

from cohortloom.llm.linking import SimilarityConfig
from cohortloom.llm.paragraph_dedup import (
    MinHashBands,
    remove_repeated_paragraphs,
    tune_bands,
)
from cohortloom.operators.salting import ROWS_PER_SALT, salted_join
from tests.llm.corpus import (
    Rows,
    replace_random_words,
    distinct_rows_by_id,
    edge_case_rows,
    random_text,
    shingle_set,
    table,
    collect_tuples,
)


def brute_force(rows: Rows) -> list[tuple]:
    lines = {
        row: (row[1] or "").replace("\n", "\n\x01").split("\x01")
        for row in distinct_rows_by_id(rows)
    }
    positions = [
        (row, line_index)
        for row in lines
        for line_index, line in enumerate(lines[row])
        if len(line.split()) >= 20
    ]
    shingle_sets = [
        shingle_set(lines[row][line_index]) for row, line_index in positions
    ]
    component_labels = list(range(len(positions)))
    for a, b in itertools.combinations(range(len(positions)), 2):
        if 7 * len(shingle_sets[a] & shingle_sets[b]) >= 3 * (
            len(shingle_sets[a]) + len(shingle_sets[b])
        ):
            min_label, max_label = sorted((component_labels[a], component_labels[b]))
            component_labels = [
                min_label if label == max_label else label for label in component_labels
            ]
    for index, (row, line_index) in enumerate(positions):
        if component_labels[index] != index:
            lines[row][line_index] = ""
    return sorted(((row[0], "".join(lines[row])) for row in rows), key=repr)


def test_keeps_only_first_paragraph_per_component(spark):
    shared_paragraph = random_text(1, 100)
    short_line = random_text(2, 19)
    texts = [
        *[
            f"{random_text(seed, 25)}\n{replace_random_words(shared_paragraph, seed, seed % 5)}\n\n{short_line}"
            for seed in range(10, 60)
        ],
        *[shared_paragraph.upper().replace("Ñ", "ñ")] * 300,
        f"{random_text(3, 20)}\n{random_text(4, 30)}\n{random_text(3, 20)}",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result = remove_repeated_paragraphs(table(spark, rows), passage_words=400)
    assert collect_tuples(result, "doc_id", "text") == brute_force(rows)


def test_consecutive_short_lines_are_one_paragraph(spark):
    wrapped = textwrap.fill(random_text(1, 45), 80)
    long_line = random_text(2, 25)
    first_line = random_text(3, 12)
    second_line = random_text(4, 12)
    cases = [
        (wrapped, wrapped),
        (wrapped, ""),
        (random_text(1, 45), ""),
        (textwrap.fill(f"{random_text(1, 44)} changed", 60), ""),
        (f"title\n \r\n{wrapped}\n{long_line}\nend", f"title\n \r\n{long_line}\nend"),
        *[
            (text, text)
            for text in (
                f"{first_line}\n{second_line}",
                f"{first_line}\n\n{second_line}",
                first_line,
                second_line,
            )
        ],
        (f"{first_line}\r\n{second_line}\r\n", ""),
    ]
    texts, expected_texts = zip(*cases)
    result = remove_repeated_paragraphs(table(spark, list(enumerate(texts))))
    assert collect_tuples(result, "doc_id", "text") == list(enumerate(expected_texts))


def test_removes_duplicate_passages_embedded_in_other_paragraphs(spark):
    passages = [random_text(seed, 50 + 3 * seed) for seed in range(20)]
    rewrapped = [passage.replace(" ", "\n", 30) for passage in passages]
    contexts = [
        (random_text(1000 + i, 70), random_text(2000 + i, 70)) for i in range(40)
    ]
    texts = [
        f"{prefix} {passage} {suffix}"
        for (prefix, suffix), passage in zip(contexts, passages + rewrapped)
    ]
    result = (
        remove_repeated_paragraphs(table(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result[:20]] == texts[:20]
    for row, (prefix, suffix), text, passage in zip(
        result[20:], contexts[20:], texts[20:], passages
    ):
        assert row.text == f"{prefix}  {suffix}"
        assert len(text.split()) - len(row.text.split()) == len(passage.split())
        assert (row.n_bytes, row.n_spans) == (len(text.encode()), 1)
        assert row.n_removed == row.n_bytes - len(row.text.encode())


@pytest.mark.parametrize("size", [9, 50])
def test_removes_exactly_the_words_in_previously_seen_windows(spark, size):
    rng = random.Random(size)
    source_words = random_text(1, 8 * size).split()

    def sample_excerpt() -> str:
        start = rng.randrange(len(source_words))
        return " ".join(source_words[start : start + rng.randint(size - 3, 2 * size)])

    texts = [
        f"{random_text(100 + i, i % 7)} {sample_excerpt()} {random_text(200 + i, i % 3)} {sample_excerpt()}"
        for i in range(60)
    ]
    texts += [
        *[texts[5]] * 300,
        "la " * size,
        "lo " * (size + 1),
        "tick tock " * 2 * size,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    seen = set()
    expected_words = {}
    for row in distinct_rows_by_id(rows):
        words, removed_positions = (row[1] or "").split(), set()
        for i in range(len(words) - size + 1):
            if (window := tuple(words[i : i + size])) in seen:
                removed_positions.update(range(i, i + size))
            seen.add(window)
        expected_words[row] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    # No text is long enough to count as a paragraph, so only duplicate passages are removed.
    result = remove_repeated_paragraphs(
        table(spark, rows), min_words=10**6, passage_words=size
    ).collect()
    expected = sorted(((row[0], expected_words[row]) for row in rows), key=repr)
    assert (
        sorted(((row.doc_id, row.text.split()) for row in result), key=repr) == expected
    )


def test_frequent_passage_segments_are_filtered_by_seed_without_join_fanout(
    spark, monkeypatch
):
    join_stats, passage = [], random_text(1, 50)

    def salted_join_spy(rows, lookup_df, join_keys, hot_keys, how="inner"):
        joined = salted_join(rows, lookup_df, join_keys, hot_keys, how)
        if join_keys == ["key"]:
            join_stats.append(
                (
                    bool(hot_keys),
                    joined.count() <= rows.count(),
                    set(joined.columns) - set(rows.columns),
                )
            )
        return joined

    monkeypatch.setattr("cohortloom.llm.paragraph_dedup.salted_join", salted_join_spy)
    contexts = [(f"before{i}", f"after{i}") for i in range(4 * ROWS_PER_SALT)]
    texts = [f"{prefix} {passage} {suffix}" for prefix, suffix in contexts]
    result = remove_repeated_paragraphs(
        table(spark, list(enumerate(texts))), min_words=10**6
    ).orderBy("doc_id")
    assert [row.text for row in result.collect()] == [
        texts[0],
        *[f"{prefix}  {suffix}" for prefix, suffix in contexts[1:]],
    ]
    assert join_stats == [(True, True, set())]


def test_minhash_bands_meet_target_recall_at_threshold():
    scheme = MinHashBands(SimilarityConfig(), *tune_bands(0.75, 0.995))
    collisions = 0
    for seed in range(1000):
        full_text = random_text(seed, 44)
        keys, rows = scheme.keys(
            pa.array([full_text, " ".join(full_text.split()[:34])])
        )
        collisions += bool(set(keys[rows == 0]) & set(keys[rows == 1]))
    assert collisions >= 985


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.01, 0.995)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_paragraphs(table(spark, [])).count() == 0
