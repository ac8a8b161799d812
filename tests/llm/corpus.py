"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "_id",
    "_version",
    "_salt",
    "row",
    "key",
    "count",
    "score",
    "size",
    "start",
    "kept",
    "digest",
    "turn",
]


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrstñ", k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"w{seed}x{position}"
    return " ".join(words)


def edge_case_rows() -> Rows:
    """Return rows covering null, blank and very long texts, a duplicate row, and duplicate, null and extreme IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, random_text(9004, 30_000)),
        (9005, random_text(9005, 60)),
        (9005, random_text(9005, 60)),
        (9006, random_text(9006, 60)),
        (9006, random_text(9007, 60)),
        (None, random_text(9005, 60)),
        (-(2**63), "日本語 😀 \x00 nul"),
        (2**62, "x" * 3000),
    ]


def table(spark: SparkSession, rows: Rows, **extra_columns: list) -> DataFrame:
    """Build a documents DataFrame, adding columns whose names conflict with the operators' internal columns."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    } | {name: pa.array(values, pa.string()) for name, values in extra_columns.items()}
    return (
        spark.createDataFrame(pa.table(columns))
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
    )


def shingle_set(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def distinct_rows_by_id(rows: Rows) -> Rows:
    """Return the distinct rows sorted by ID, nulls last."""
    return sorted(dict.fromkeys(rows), key=lambda row: (row[0] is None, row[0]))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
