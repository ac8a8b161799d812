"""Test block-based exact deduplication against a reference that groups by full text."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortloom.llm import jobs
from cohortloom.llm.exact_dedup import (
    BLOCK_BYTES,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from cohortloom.llm.statements import EXACT_DEDUP_SQL
from tests.comparing import assert_same_rows, run_statement
from tests.llm.corpus import (
    Rows,
    distinct_rows_by_id,
    edge_case_rows,
    random_text,
    uses_python_udf,
    table,
    collect_tuples,
)

COLUMNS = "doc_id", "keep_id", "group_size", "kept", "text_sha256"


def brute_force(rows: Rows) -> list[tuple]:
    groups = defaultdict(list)
    for row in sorted(distinct_rows_by_id(rows), key=lambda row: -len(row[1] or "")):
        groups[re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")].append(row)
    results = [
        (
            row[0],
            group[0][0],
            len(group),
            row == group[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for row in group
    ]
    return sorted(results, key=repr)


@pytest.mark.parametrize("block_bytes", [64, BLOCK_BYTES])
def test_duplicate_groups_match_brute_force(spark, block_bytes):
    a = "a" * block_bytes
    b = "b" * block_bytes
    long_text = random_text(1, 700)
    texts = [
        # The same blocks, reordered and repeated.
        *[
            a,
            a + a,
            a + a + a,
            a + a + a + a,
            a + b,
            b + a,
            a + b + a,
            f"{a} {b}",
            a + b + a + "a",
            "a",
        ],
        *[
            long_text,
            long_text.replace(" ", "\n\n"),
            long_text.replace(" ", ""),
            long_text + ".",
            long_text.upper(),
        ],
        # Non-ASCII whitespace is significant, and length is measured in code points.
        *["x y", "x y", "xy", "é  é", "é é  ", "éé\t\t\t"],
        *["a hot text"] * 600,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result = find_exact_duplicates(table(spark, rows), block_bytes)
    assert collect_tuples(result, *COLUMNS) == brute_force(rows)
    assert not uses_python_udf(result)


def test_distinguishes_blocks_with_colliding_hashes(spark):
    texts = spark.range(300_000).select(F.md5(F.col("id").cast("string")).alias("text"))
    by_hash = texts.groupBy(F.hash(F.col("text").cast("binary"))).agg(
        F.collect_list("text").alias("texts")
    )
    rows = list(enumerate(by_hash.where(F.array_size("texts") > 1).first().texts * 2))
    assert collect_tuples(
        find_exact_duplicates(table(spark, rows)), *COLUMNS
    ) == brute_force(rows)


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    documents = table(
        spark,
        [(1, "a b"), (2, "a  b"), (3, "c"), (3, "c"), (None, "d"), (4, None), (5, "")],
    )
    deduplicated = drop_exact_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert collect_tuples(deduplicated, "doc_id", "text") == [
        (2, "a  b"),
        (3, "c"),
        (4, None),
        (None, "d"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(table(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        jobs.run_exact_dedup(spark, small_dir),
        run_statement(EXACT_DEDUP_SQL, small_dir),
    )
