"""Test detection of verbatim and modified benchmark items. The questions are synthetic."""

import re

import pandas as pd

from cohortloom.llm import decontamination, jobs
from cohortloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    edge_case_rows,
    random_text,
    uses_python_udf,
    table,
    collect_tuples,
)

ITEMS_SCHEMA = "item_id long, text string"
TEMPLATE = (
    "{} walks {} {} to the market and {} walks {} {} to the river. How much further does {} walk than {}, "
    "if {} stops and {} goes on?"
)
QUESTION = TEMPLATE.format(
    "Alice", 12, "miles", "Bob", 7, "miles", "Alice", "Bob", "Alice", "Bob"
)
SHORT_QUESTION = "What is the capital of France?"


def test_detects_verbatim_and_reparameterised_copies_without_false_positives(spark):
    texts = {
        "copy": QUESTION,
        "lower case": QUESTION.lower().replace(" ", "\n").replace(",", ""),
        "upper case": QUESTION.upper(),
        "half": QUESTION.split(". ")[0],
        "renamed": TEMPLATE.format(
            "Zoë", "1,500.5", "km", "Ravi", "nine", "km", "Zoë", "Ravi", "Zoë", "Ravi"
        ),
        "short item": SHORT_QUESTION,
        "both": f"{SHORT_QUESTION} {QUESTION}",
        "slots in disorder": TEMPLATE.format(
            "Ann", 1, "km", "Ben", 2, "hours", "Cy", "Di", "Ed", "Flo"
        ),
        "a phrase": "walks 12 miles to the market and Bob walks",
        "other numbers": " ".join(map(str, range(100, 130))),
    }
    case_names = list(texts)
    rows = [
        (i, f"{random_text(i, 30)} {text} {random_text(i + 50, 30)}")
        for i, text in enumerate(texts.values())
    ]
    rows += [(doc_id, QUESTION) for doc_id in range(100, 400)] + [
        (None, random_text(1, 30_000) + " " + QUESTION)
    ]
    items = [
        (5, QUESTION),
        (4, QUESTION),
        (6, SHORT_QUESTION),
        (7, " ".join(map(str, range(30)))),
        (8, None),
        (None, ""),
    ]
    result = find_contamination(
        table(spark, rows + edge_case_rows()),
        spark.createDataFrame(items, ITEMS_SCHEMA),
    )
    contaminated = result.where("contaminated").collect()
    assert {
        case_names[row.doc_id]: row[2:]
        for row in contaminated
        if row.doc_id in range(100)
    } == {
        "copy": (1, 4, 30, False),
        "lower case": (1, 4, 30, False),
        "upper case": (1, 4, 30, False),
        "half": (1, 4, 15, False),
        "renamed": (1, 4, 30, True),
        "short item": (1, 6, 6, False),
        "both": (2, 4, 30, False),
    }
    assert len(contaminated) == 7 + 301 and result.count() == len(
        rows + edge_case_rows()
    )
    assert not uses_python_udf(result)


def test_matches_substituted_values_with_different_token_counts(spark):
    name_template = "how many apples are left after {} gives away half of the basket"
    number_template = "a farmer plants a row of {} trees along the old stone wall"
    sum_prefix = "add up the numbers 1 2 3 4 5 6 7 8 9"
    items = [
        (1, name_template.format("Alice")),
        (2, number_template.format("twenty five")),
        (3, f"{sum_prefix} 10 and halve the sum"),
    ]
    texts = [
        *map(name_template.format, ["Mary Ann", "Jean-Luc Roy"]),
        *map(number_template.format, ["25", "one hundred and five", "Twenty-Five"]),
        sum_prefix,
        name_template.format("somebody else"),
    ]
    rows = [
        (i, f"{random_text(i, 9)} {text} {random_text(i + 50, 9)}")
        for i, text in enumerate(texts)
    ]
    contaminated = find_contamination(
        table(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    ).where("contaminated")
    assert collect_tuples(
        contaminated, "doc_id", "item_id", "matched_tokens", "reparameterised"
    ) == [
        (0, 1, 13, True),
        (1, 1, 13, True),
        (2, 2, 14, True),
        (3, 2, 14, True),
        (4, 2, 14, False),
        (5, 3, 13, False),
    ]


def test_phrase_shared_by_many_items_is_matched_once_across_documents(
    spark, monkeypatch
):
    phrase = "which of the following answers would you say is best"
    original_matches = decontamination._matches
    trace_counts = []

    def matches_spy(hits, *args):
        trace_counts.append(hits.select("trace").distinct().count())
        return original_matches(hits, *args)

    monkeypatch.setattr(decontamination, "_matches", matches_spy)
    items = [(i, f"{phrase} {random_text(i, 10)}") for i in range(400)]
    rows = [(i, f"{random_text(1000 + i, i % 40)} {phrase} again") for i in range(2000)]
    rows += [
        (5000, items[7][1]),
        (5000, items[7][1]),
        (5001, f"{random_text(5001, 9)} {items[7][1]}"),
        (5002, items[8][1]),
    ]
    contaminated = find_contamination(
        table(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    ).where("contaminated")
    assert collect_tuples(contaminated, "doc_id", "n_items", "item_id") == [
        (5000, 1, 7),
        (5000, 1, 7),
        (5001, 1, 7),
        (5002, 1, 8),
    ]
    assert trace_counts == [3]


def test_long_document_matching_in_every_window_fits_in_memory(spark):
    documents = table(spark, [(1, " ".join([QUESTION] * 700))])
    result = find_contamination(
        documents, spark.createDataFrame([(4, QUESTION)], ITEMS_SCHEMA)
    )
    assert collect_tuples(result, "doc_id", "n_items", "item_id", "matched_tokens") == [
        (1, 1, 4, 30)
    ]


def test_handles_empty_benchmark_or_documents(spark):
    documents = table(spark, edge_case_rows())
    assert collect_tuples(
        drop_contaminated(documents, spark.createDataFrame([], ITEMS_SCHEMA)), "*"
    ) == collect_tuples(documents, "*")
    assert (
        find_contamination(
            table(spark, []), spark.createDataFrame([(1, QUESTION)], ITEMS_SCHEMA)
        ).count()
        == 0
    )


def test_job_matches_brute_force_13_gram_search(spark, medium_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"[^\W_]+|[$%]", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    documents, items = (
        pd.read_parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    benchmark_ngrams = set().union(*map(extract_ngrams, items["text"]))
    expected = {
        doc_id
        for doc_id, text in zip(documents["doc_id"], documents["text"])
        if extract_ngrams(text) & benchmark_ngrams
    }
    contaminated = (
        jobs.run_decontamination(spark, medium_dir).where("contaminated").collect()
    )
    assert expected and {row.doc_id for row in contaminated} == expected
