"""Tests for secret scanning on held-out findings. All credentials in this file are synthetic."""

import random
import string

import pytest

from cohortloom.llm.secret_scan import (
    SecretForest,
    get_common_words,
    find_candidates,
    scan_secrets,
    train_forest,
)
from tests.llm.corpus import edge_case_rows, table, collect_tuples

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
WORDS = ["account", "manager", "service", "your", "token", "here", "request", "handler"]


def random_key(
    seed: int, length: int = 32, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def finding(seed: int) -> tuple:
    rng = random.Random(seed)
    hex_key = random_key(seed, 40, "0123456789abcdef")
    return rng.choice(
        [
            (
                random_key(seed, rng.randint(20, 50)),
                rng.choice(['api_key = "', "use "]),
                "",
                "app.py",
                True,
            ),
            (hex_key, "token: ", "", None, True),
            (hex_key, "commit ", "", None, False),
            (random_key(seed), 'api_key = "', '"', "tests/fixtures.py", False),
            (
                "_".join(rng.sample(WORDS, 4)),
                rng.choice(['api_key = "', "use "]),
                None,
                "app.py",
                False,
            ),
        ]
    )


@pytest.fixture(scope="module")
def forest(spark):
    return train_forest(
        spark.createDataFrame(
            [*map(finding, range(600)), (None,) * 5], FINDINGS_SCHEMA
        ),
        WORDS,
    )


def test_classifies_held_out_findings(spark, forest):
    scored_rows = forest.scored(
        spark.createDataFrame(map(finding, range(1000, 1300)), FINDINGS_SCHEMA)
    ).collect()
    assert sum((row.score >= 0.5) == row.is_secret for row in scored_rows) >= 297


def test_scan_reports_secret_offsets_and_drops_false_positives(spark, forest):
    secret = random_key(1)
    checksum = random_key(2, 40, "0123456789abcdef")
    text = f'😀 commit {checksum}\napi_key = "your_account_token_here"\n{"word " * 30_000}api_key = "{secret}"'
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, f"token: {checksum}"),
        *edge_case_rows(),
    ]
    documents_df = table(
        spark,
        rows,
        file=["app.py", "app.py", "tests/fixtures.py", *[None] * (len(rows) - 3)],
    )
    assert collect_tuples(
        scan_secrets(documents_df, forest, path="file"),
        "doc_id",
        "start",
        "length",
        "beginning",
    ) == [
        (1, text.index(secret), 32, secret[:4]),
        (None, 7, 40, checksum[:4]),
    ]
    assert scan_secrets(table(spark, []), forest).count() == 0


def test_candidates_are_long_tokens_and_assigned_values(spark):
    text = "short password='p@ss w' pwd: \"hunter2!x\" aGVsbG8gd29ybGQgYWdhaW4= end"
    assert collect_tuples(
        find_candidates(table(spark, [(1, text)])), "start", "value", "after"
    ) == [
        (30, "hunter2!x", '" '),
        (41, "aGVsbG8gd29ybGQgYWdhaW4=", " end"),
    ]


def test_unquoted_assignments_are_candidates(spark):
    # Dummy password, not a real credential.
    value = "Tr0ub4dor&3xQ"
    prefixes = [
        "password: ",
        "password = ",
        "password:",
        "password=",
        "db:\n  PWD:\t",
        "token    =   ",
        '"secret": ',
    ]
    texts = [
        f"{prefix}{value}\nport: 1" for prefix in [*prefixes, "password ", "colour: "]
    ]
    candidates_df = find_candidates(table(spark, list(enumerate(texts))))
    assert collect_tuples(candidates_df, "doc_id", "start", "value") == [
        (doc_id, len(prefix), value) for doc_id, prefix in enumerate(prefixes)
    ]


def test_dictionary_coverage_counts_characters_within_known_words(spark):
    dictionary = get_common_words(
        table(spark, [(1, "the cat, the catalog and a dog; the cat"), (2, None)]),
        size=3,
    )
    assert dictionary == ["the", "cat", "and"]
    findings_df = spark.createDataFrame(
        [(value, "", "", "", False) for value in ("xCathe9and", "zzz", "")],
        FINDINGS_SCHEMA,
    )
    coverage_df = SecretForest(dictionary, "dictionary_coverage").scored(findings_df)
    assert dict(collect_tuples(coverage_df, "value", "score")) == {
        "xCathe9and": 0.8,
        "zzz": 0,
        "": 0,
    }


def test_forest_without_training_data_keeps_all_candidates(spark):
    untrained_forest = train_forest(spark.createDataFrame([], FINDINGS_SCHEMA), [])
    assert (
        scan_secrets(
            table(spark, [(1, "a_long_name_of_some_variable")]), untrained_forest
        ).count()
        == 1
    )
